from collections import Counter

import corpus_pipeline
from tests.llm.rows import ODD, documents
from tests.llm.test_quality import sample


def test_each_stage_acts_on_what_the_last_one_kept(spark, scratch):
    # Made-up texts: good ones have odd ids, junk has even ids
    texts, labels = sample(300, 3)
    item = "a made up benchmark question about nothing that anyone would ever ask in earnest"
    texts += [texts[51], f"{texts[53]} {item} {texts[55]}", *ODD, *ODD]
    docs = documents(spark, texts)
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(list(enumerate(labels)), "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = [docs]
    for _, stage in corpus_pipeline.STAGES:
        kept.append(stage(spark, kept[-1], scratch))
    assert all(k.columns == docs.columns for k in kept[:-1])
    ids = [{r.doc_id for r in k.select("doc_id").collect()} for k in kept]
    good = {i for i in range(300) if labels[i]}
    assert len(ids[1] & good) > 140 and not ids[1] & (set(range(300)) - good)
    assert {51, 300, 301} <= ids[1] and 51 in ids[2] and 300 not in ids[2]
    assert ids[2] - ids[3] == {301} and ids[4] == ids[3]
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()} == ids[4]


def test_stages_keep_empty_tables_and_rows_without_labels(spark, scratch):
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for texts in ([], ["one text", None]):
        docs = documents(spark, texts)
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, scratch)
        assert docs.count() == len(texts)


def test_rows_with_null_and_repeated_ids_are_judged_one_by_one(spark, scratch):
    item = "a made up benchmark question about nothing that anyone would ever ask in earnest"
    one, two, three = (" ".join(f"{word}{i}" for i in range(60)) for word in ("red", "green", "blue"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(1, one), (1, one), (None, two), (None, two), (2, three), (2, f"{item} {item}"), (None, f"leak {item}"), (None, one)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, scratch)
    assert Counter(map(tuple, kept.collect())) == Counter([(1, one), (None, two), *rows[4:7]])
    clean = corpus_pipeline.drop_benchmark_leaks(spark, kept, scratch)
    assert Counter(map(tuple, clean.collect())) == Counter([(1, one), (None, two), (2, three)])
