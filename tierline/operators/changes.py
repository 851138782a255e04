"""Keyed upserts: keep the latest version of every key.

``apply_changes`` merges a change feed into a target by key: a new key is
inserted, an existing key is replaced by a change with a greater sequence, and
a change with a smaller sequence leaves the stored row alone.  Rows are
compared on a total order (the sequence columns, then the remaining columns),
so the result is the same however the changes are split, ordered or repeated.

The reduction is a single ``groupBy(keys).agg(max(struct(order..., row)))``.
``max`` over a struct is an ordinary aggregate with a partial (map-side) step,
so a hot key holding a large share of the rows is collapsed inside each map
task before the shuffle; no group is ever gathered into one task.  NULL key
parts group together, NULL sequence values rank lowest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.operators.joins import small_side

_WINNER = "_latest"


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    sequence_by: Sequence[str],
    tie_break: Sequence[str] | None = None,
) -> DataFrame:
    """One row per distinct ``keys``: the greatest by ``sequence_by`` then ``tie_break``.

    ``tie_break`` defaults to every other column in table order.  Comparison
    is lexicographic, each column descending with NULL lowest.  Exact repeats
    collapse to one row.  Output columns keep ``df``'s order and types.
    """
    keys = list(keys)
    order = list(sequence_by)
    if tie_break is None:
        tie_break = [c for c in df.columns if c not in keys and c not in order]
    order += [c for c in tie_break if c not in order]
    # Every non-key column is carried so the winner is a whole row; the order
    # columns come first and decide the comparison.
    rest = [c for c in df.columns if c not in keys and c not in order]
    fields = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    fields += [F.col(c).alias(f"_r{i}") for i, c in enumerate(rest)]
    reduced = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias(_WINNER))
    lookup = {c: f"{_WINNER}._o{i}" for i, c in enumerate(order)}
    lookup.update({c: f"{_WINNER}._r{i}" for i, c in enumerate(rest)})
    return reduced.select(
        *[F.col(c) if c in keys else F.col(lookup[c]).alias(c) for c in df.columns]
    )


def split_by_keys(current: DataFrame, changes: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The rows of ``current`` whose key occurs in ``changes``, and the others (NULL key parts match NULL)."""
    changed = small_side(changes.select(*keys).distinct())
    cond = None
    for k in keys:
        c = current[k].eqNullSafe(changed[k])
        cond = c if cond is None else cond & c
    return current.join(changed, cond, "left_semi"), current.join(changed, cond, "left_anti")


def merge_changes(
    current: DataFrame | None,
    changes: DataFrame,
    keys: Sequence[str],
    sequence_by: Sequence[str],
    tie_break: Sequence[str] | None = None,
) -> tuple[DataFrame | None, DataFrame]:
    """The stored rows that ``changes`` leave alone (``None`` without a target), and the rows of all keys that they touch.

    Arguments are those of :func:`apply_changes`.
    """
    changes = changes.select(*(current.columns if current is not None else changes.columns))
    if current is None:
        return None, latest_per_key(changes, keys, sequence_by, tie_break)
    touched, untouched = split_by_keys(current, changes, keys)
    return untouched, latest_per_key(touched.unionByName(changes), keys, sequence_by, tie_break)


def apply_changes(
    current: DataFrame | None,
    changes: DataFrame,
    keys: Sequence[str],
    sequence_by: Sequence[str],
    tie_break: Sequence[str] | None = None,
) -> DataFrame:
    """The target after upserting ``changes`` into ``current`` (which may be ``None``: empty).

    ``current`` must carry the sequence columns so later changes compare with
    the stored version.  Columns bind by name.  Only the stored rows whose key
    occurs in ``changes`` take part in the reduction; the other stored rows
    pass through without a shuffle.  The changed keys are broadcast when their
    size is within the broadcast limit, and joined by shuffle otherwise.
    """
    untouched, merged = merge_changes(current, changes, keys, sequence_by, tie_break)
    return merged if untouched is None else untouched.unionByName(merged)
