import re
from itertools import permutations

from pyspark.sql import functions as F

from tierline.llm import filter_audit
from tierline.llm.filter_audit import audit_filters

# Made-up texts
LONG = " ".join(f"word{i}" for i in range(60))
TEXTS = [None, "", "short", "short", LONG, LONG, LONG, LONG + " #", LONG.upper(), "same " * 70, "SAME $ " * 70, "same " * 70]
SCHEMA = "doc_id long, text string, source string, part int, mask string"


def slow_audit(rows, good, toxic):
    """Apply the filters one after the other, in every order, document by document."""

    def fails(i, text):
        words = re.findall("[^\x20\x09-\x0d]+", text)
        return {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": any((t or "") == text and j is not None and (i is None or j < i) for j, t, *_ in rows),
        }

    judged = [(i, source or "", fails(i, text or "")) for i, text, source, *_ in rows]
    out = {}
    for part in {p for _, p, _ in judged}:
        for order in map("".join, permutations("ABCDE")):
            left = [(i, f) for i, p, f in judged if p == part]
            for step, letter in enumerate(order, 1):
                gone = [(i, f) for i, f in left if f[letter]]
                failing = [f for _, p, f in judged if p == part and f[letter]]
                left = [(i, f) for i, f in left if not f[letter]]
                alone = sum(sum(f.values()) == 1 for f in failing)
                lost = [sum(i in some for i, _ in gone) for some in (good, toxic)]
                out[part, order, step] = [len(left), len(gone), len(failing) - len(gone), alone, *lost]
    for part, order, step in list(out):
        same = [v[1] for (p, o, s), v in out.items() if p == part and o[s - 1] == order[step - 1]]
        out[part, order, step].append(sum(same))
    return out


def audited(spark, rows, good=(), toxic=()):
    labels = spark.createDataFrame([(i, int(i in good), int(i in toxic)) for i in {*good, *toxic}], "doc_id long, quality int, toxic int")
    found = audit_filters(spark.createDataFrame(rows, SCHEMA), labels).collect()
    assert len({r[:3] for r in found}) == len(found)
    return {tuple(r[:3]): list(r[3:]) for r in found}


def test_every_order_matches_filtering_one_by_one(spark):
    rows = [(i, t, [None, "", "web", "books"][i % 4], 1, "x") for i, t in enumerate(TEXTS)]
    rows += [(None, "short", "web", 1, "x"), (None, "no id", "web", 1, "x"), rows[4], rows[4]]
    good, toxic = {0, 4, 5, 8}, {5, 9, 11}
    assert audited(spark, rows, good, toxic) == slow_audit(rows, good, toxic)


def test_more_parts_than_the_recursion_allows_by_default(spark):
    before = spark.conf.get(filter_audit.ROW_LIMIT)
    spark.conf.set(filter_audit.ROW_LIMIT, "1000")
    try:
        assert len(audited(spark, [(i, "x", f"s{i}", 1, "x") for i in range(5)])) == 5 * 600
        assert spark.conf.get(filter_audit.ROW_LIMIT) == "1000"
    finally:
        spark.conf.set(filter_audit.ROW_LIMIT, before)


def test_other_filters_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "x", "a", 7, "x"), (2, "yy", "a", None, "x")], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    found = audit_filters(docs, labels, {"P": "part > 5", "L": "length(text) > 1"})
    kept = {(r.filter_order, r.step): r.kept for r in found.collect()}
    assert kept == {("PL", 1): 1, ("PL", 2): 0, ("LP", 1): 1, ("LP", 2): 0}
    assert audit_filters(docs.where(F.lit(False)), labels).collect() == []
