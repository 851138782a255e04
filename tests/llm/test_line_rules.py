import re
from collections import defaultdict

from tests.llm.rows import ODD, documents
from tierline.llm.line_rules import clean_lines

# Made-up texts
PROSE = "The river rose in spring, and the ferry stayed ashore for nine days before anyone crossed."
MORE = "By June it ran low again; children looked for shells where boats had been."
MENU = "Home | News | Sport | Weather | Travel | Shop"
CASES = [
    *ODD,
    PROSE * 3,
    f"{PROSE}\n{PROSE}\n{MENU}\n{PROSE}",
    "\n".join([MENU, "Log in", "© 2020 Example. All rights reserved.", PROSE, MENU, MENU]),
    "one two three four five six seven eight nine " * 6,
    "a b c d e f g h",
    "a b c d e f g h a b c d e f g h",
    "same " * 40,
    "### " + PROSE.replace(" ", "### "),
    " ".join(f"w{i % 97 % 31}" for i in range(5000)),
]


def slow_counts(text):
    """The counts worked out window by window."""
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    places = defaultdict(list)
    for i in range(len(words) - 7):
        places[tuple(words[i : i + 8])].append(i)
    repeated = {p for found in places.values() if len(found) > 1 for i in found for p in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_counts_match_a_slow_version(spark):
    for r in clean_lines(documents(spark, CASES)).collect():
        n_words, *_, repeated = expected = slow_counts(r.text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (n_words < 20 or 100 * repeated > 30 * n_words)
        assert not (r.base_failed and r.kept)


def test_poor_lines_go_and_prose_stays(spark):
    texts = [f"{PROSE}\n{MENU}\n\n{MORE} Read more\nLog in", f"{PROSE}\n" + f"{MENU}\n" * 9, PROSE.upper().replace(" ", "!! "), f"{PROSE} {MORE}"]
    mixed, menus, shouted, clean = sorted(clean_lines(documents(spark, texts)).collect())
    assert mixed.cleaned == f"{PROSE}\n\n{MORE} Read more" and mixed.kept
    assert not menus.kept and not shouted.kept
    assert clean.kept and clean.cleaned == clean.text


def test_other_columns_stay_and_empty_tables_work(spark):
    docs = documents(spark, [PROSE, PROSE])
    assert set(docs.columns) < set(clean_lines(docs).columns)
    assert clean_lines(clean_lines(docs)).columns == clean_lines(docs).columns
    assert clean_lines(docs.limit(0)).collect() == []
