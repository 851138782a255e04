"""Clean texts line by line, then reject documents that lose too much of their text.

Everything is a DataFrame function over one row, so nothing is shuffled and
neither a very long text nor a very common line gathers rows in a task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space between words.
BLANK = r"[\x20\x09-\x0D]"
SYMBOL = "[#*$%&|<>]"
#: Marks that prose rarely holds; a line with more than one in eight characters of these is not prose.
MARK = r"[#*$%&|<>{}\[\]\\=_~^+@]"
#: What separates the entries of a menu.
SEPARATOR = "[|>»›•·]"
#: A short line that starts with one of these, and doesn't end a sentence, is navigation.
MENU = (
    r"(?i)^\W*(home|menu|search|log ?in|log ?out|sign ?(in|up|out)|register|subscribe|about( us)?|contact( us)?|site ?map"
    r"|next|previous|back to top|skip to (main )?content|read more|share( this)?|print|categories|related (posts|articles))\b"
)
#: Phrases that web pages add to every text.
BOILERPLATE = (
    r"(?i)(all rights reserved|terms of (use|service)|privacy policy|(we|site) uses? cookies|accept (all )?cookies"
    r"|enable javascript|javascript is (disabled|required)|lorem ipsum|powered by wordpress|click here to)"
)
#: Length of the word windows that are looked for twice in a text.
WINDOW = 8


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, BLANK + "+"), "")


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda total, n: total + n)


def repeated_words(words: Column) -> Column:
    """How many words stand in a window of ``WINDOW`` words that the list holds at least twice."""

    def windows(hashes: Column) -> Column:
        last = F.size(hashes) - WINDOW
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))

    def covered(found: Column) -> Column:
        """Words under the repeated windows: each window adds those that the next one doesn't hold."""
        placed = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        repeated = _let(placed, lambda p: F.filter(p, lambda x, i: (F.get(p, i - 1)["hash"] == x["hash"]) | (F.get(p, i + 1)["hash"] == x["hash"])))
        starts = F.sort_array(F.transform(repeated, lambda x: x["at"]))
        return _let(starts, lambda s: _total(F.transform(s, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(s, i + 1) - at, F.lit(WINDOW))))))

    found = _let(F.transform(words, lambda w: F.xxhash64(w)), windows)
    some = _let(found, lambda f: F.when(F.size(F.array_distinct(f)) < F.size(f), covered(f)).otherwise(0))
    return F.when(F.size(words) > WINDOW, some).otherwise(0)


def is_poor(line: Column) -> Column:
    """Whether a line fails a rule on punctuation, navigation or boilerplate.  Blank lines pass."""

    def verdict(counts: Column) -> Column:
        size, n_words, separators = F.length(line), counts["words"], counts["separators"]
        short = n_words <= 10
        punctuation = (8 * counts["marks"] > size) | ~short & ((5 * _count(line, "[!?]") > n_words) | ~line.rlike(r"\p{P}"))
        navigation = (separators >= 3) & (5 * separators > n_words) | short & line.rlike(MENU) & ~line.rlike(r"[.!?]\s*$")
        # In a long line, such a phrase is a remark within the text
        return punctuation | navigation | (n_words <= 40) & line.rlike(BOILERPLATE)

    n_words = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1
    return _let(F.struct(n_words.alias("words"), _count(line, SEPARATOR).alias("separators"), _count(line, MARK).alias("marks")), verdict)


def clean_lines(docs: DataFrame, text: str = "text", most_lost: float = 0.5) -> DataFrame:
    """Remove poor lines from every text and judge what is left.

    Args:
        docs: Documents; all their columns are kept, except those named as a new one.
        most_lost: The largest share of its characters that a document may lose.

    Returns:
        ``docs`` with ``cleaned`` (the text without the lines that :func:`is_poor`
        finds), ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (of
        ``SYMBOL``), ``n_dup_lines`` (lines with a word that equal an earlier one),
        ``n_repeat_words`` (see :func:`repeated_words`), ``base_failed`` (under 20
        words, or over 30% of them repeated) and ``kept`` (passes both the base rules
        and the lines' verdict).

        A null text counts as empty and fails.  Every row is returned, repeated ones
        too, and judged by its own text alone; an empty table gives an empty result.
    """
    def judged(whole: Column) -> Column:
        lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
        cleaned = F.array_join(F.filter(F.split(whole, "\n"), lambda x: ~is_poor(x)), "\n")
        return F.struct(
            _let(_words(whole), lambda w: F.struct(F.size(w).cast("long").alias("n"), F.length(F.array_join(w, "")).cast("long").alias("chars"), repeated_words(w).cast("long").alias("repeated"))).alias("words"),
            _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            cleaned.alias("cleaned"),
        )

    whole = F.coalesce(F.col(text), F.lit(""))
    new = ["cleaned", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    n_words, repeated = F.col("_found.words.n"), F.col("_found.words.repeated")
    base_failed = (n_words < 20) | (100 * repeated > 30 * n_words)
    lost = F.length(whole) - F.length("_found.cleaned")
    return docs.withColumn("_found", _let(whole, judged)).select(
        *[F.col(f"`{c}`") for c in docs.columns if c not in new],
        F.col("_found.cleaned").alias("cleaned"),
        n_words.alias("n_words"),
        F.col("_found.words.chars").alias("word_chars"),
        _count(whole, SYMBOL).cast("long").alias("n_symbols"),
        F.col("_found.n_dup_lines").alias("n_dup_lines"),
        repeated.alias("n_repeat_words"),
        base_failed.alias("base_failed"),
        (~base_failed & (lost <= most_lost * F.length(whole))).alias("kept"),
    )
