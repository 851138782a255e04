"""Data-quality expectations: named row rules that drop rows or fail a run.

An :class:`Expectation` is a SQL predicate with a name and an action.  A row
*meets* it when the predicate is true; false and NULL both violate it, as in a
``WHERE`` clause.  Every rule sees every input row: a row that breaks a drop
rule and a fail rule still fails the run.

Three ways to apply rules, all lazy plans that Catalyst optimises:

* :func:`enforce` for batch tables: counts fail-rule violations in one
  aggregation (an action, over the predicate columns only), raises
  :class:`ExpectationFailed` before anything is written, then returns the
  lazily filtered rows.
* :func:`expect` for views and streams: a guard filter that raises on the
  first violating row, an ``observe`` barrier that stops later drop filters
  from being pushed into the scan below the guard, then the drop filters.
* :func:`rule_metrics` for the passed / failed count of every rule, optionally
  per group (for example per source file), in a single aggregation pass.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

DROP = "drop"
FAIL = "fail"


class ExpectationFailed(RuntimeError):
    """A fail rule was violated; the update must not be applied."""

    def __init__(self, rule: str, violations: int | None = None, detail: str = ""):
        self.rule = rule
        self.violations = violations
        count = f" by {violations} row(s)" if violations is not None else ""
        super().__init__(f"expectation {rule} violated{count}; update aborted{detail}")


@dataclass(frozen=True)
class Expectation:
    name: str
    predicate: str
    action: str = DROP

    def __post_init__(self):
        if self.action not in (DROP, FAIL):
            raise ValueError(f"action must be {DROP!r} or {FAIL!r}, not {self.action!r}")

    @property
    def met(self) -> Column:
        """True when the row meets the rule; NULL counts as a violation."""
        return F.coalesce(F.expr(self.predicate), F.lit(False))

    @property
    def violated(self) -> Column:
        return ~self.met


def _by_action(rules: Iterable[Expectation], action: str) -> list[Expectation]:
    return [r for r in rules if r.action == action]


def drop_violations(df: DataFrame, rules: Sequence[Expectation]) -> DataFrame:
    """Keep the rows that meet every drop rule.

    The bare predicates are used: a filter drops NULL as it drops false, and
    plain comparisons can be pushed into the Parquet scan.
    """
    keep = [F.expr(r.predicate) for r in _by_action(rules, DROP)]
    if not keep:
        return df
    cond = keep[0]
    for c in keep[1:]:
        cond = cond & c
    return df.where(cond)


def fail_violation_counts(df: DataFrame, rules: Sequence[Expectation]) -> dict[str, int]:
    """Violations of each fail rule, computed in one aggregation over all rows."""
    fails = _by_action(rules, FAIL)
    if not fails:
        return {}
    row = df.agg(*[F.count_if(r.violated).alias(r.name) for r in fails]).first()
    return {r.name: int(row[r.name] or 0) for r in fails}


def check_fail_rules(df: DataFrame, rules: Sequence[Expectation]) -> None:
    """Raise :class:`ExpectationFailed` naming the first violated fail rule."""
    for name, n in fail_violation_counts(df, rules).items():
        if n:
            raise ExpectationFailed(name, n)


def enforce(df: DataFrame, rules: Sequence[Expectation]) -> DataFrame:
    """Batch form: check fail rules on every row now, return the rows meeting the drop rules.

    The check is an aggregation, so its verdict does not depend on how the
    input is split into files or row groups.
    """
    check_fail_rules(df, rules)
    return drop_violations(df, rules)


def guard(df: DataFrame, rules: Sequence[Expectation]) -> DataFrame:
    """Lazy fail check: a filter that raises on the first row violating a fail rule."""
    out = df
    for r in _by_action(rules, FAIL):
        msg = f"expectation {r.name} violated; update aborted"
        out = out.where(F.when(r.violated, F.raise_error(F.lit(msg))).isNull())
    return out


def expect(df: DataFrame, rules: Sequence[Expectation], name: str = "expectations") -> tuple[DataFrame, Observation | str]:
    """View / stream form of the rules.

    Returns the rows meeting every drop rule, and where the passed / failed
    counts per rule go: an ``Observation`` for batch input, or the name of the
    observed metrics in the query progress for streaming input.  Fail rules
    raise while rows are read.  The ``observe`` node sits between the fail
    guard and the drop filters: it keeps the drop predicates from being
    pushed into the scan where they could skip row groups the guard has to see.
    """
    guarded = guard(df, rules)
    metrics = [F.count(F.lit(1)).alias("rows")]
    metrics += [F.count_if(r.violated).alias(r.name) for r in rules]
    handle: Observation | str = name if df.isStreaming else Observation(name)
    observed = guarded.observe(handle, *metrics)
    return drop_violations(observed, rules), handle


def rule_metrics(
    df: DataFrame,
    rules: Sequence[Expectation],
    by: Sequence[str] = (),
) -> DataFrame:
    """Passed and failed row counts per rule (and per ``by`` group).

    One aggregation pass computes every rule's failures; the result is then
    unpivoted to ``(*by, rule, action, passed_rows, failed_rows)``.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(r.violated).alias(f"_f{i}") for i, r in enumerate(rules)]
    counts = df.groupBy(*by).agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(r.name).alias("rule"),
                F.lit(r.action).alias("action"),
                F.col(f"_f{i}").alias("failed_rows"),
            )
            for i, r in enumerate(rules)
        ]
    )
    return (
        counts.select(*by, "_rows", F.inline(entries))
        .select(
            *by,
            "rule",
            "action",
            (F.col("_rows") - F.col("failed_rows")).alias("passed_rows"),
            F.col("failed_rows").cast("bigint").alias("failed_rows"),
        )
    )


def violated_rule_names(rules: Sequence[Expectation]) -> Column:
    """Array of the names of the rules a row violates, in rule order."""
    return F.filter(
        F.array(*[F.when(r.violated, F.lit(r.name)) for r in rules]),
        lambda x: x.isNotNull(),
    )
