"""The operators applied to a folder of tables: each function takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm import embedding_dedup, quality, sharding
from tierline.llm.chat import render_perspectives
from tierline.llm.decontamination import find_leaks
from tierline.llm.filter_audit import audit_filters
from tierline.llm.html_text import extract_text
from tierline.llm.license_scan import scan_licenses
from tierline.llm.line_rules import clean_lines
from tierline.llm.shared import scratch_path
from tierline.llm.simhash_dedup import near_duplicates
from tierline.llm.token_alignment import align_tokens
from tierline.llm.token_files import read_tokens, write_tokens
from tierline.llm.vocabulary import piece_model, tokenizer_spec
from tierline.llm.word_bpe import encode_digests


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out() -> F.Column:
    """One document in four never trains the classifier, so that its accuracy can be measured."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, from a model trained on those that are not held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = quality.train(docs, _table(spark, folder, "labels").where(~_held_out()))
    scored = quality.score(docs, model)
    return scored.select("doc_id", _held_out().alias("held_out"), "score", "predicted")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes, equal texts together."""
    docs = _table(spark, folder, "documents")
    dealt = sharding.shard_by_size(docs, shards=24)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to files, read them back, and report place, length and checksum of each."""
    path = scratch_path(spark, "tokens")
    spec = tokenizer_spec(None, "byte_bpe_50k.json")
    write_tokens(_table(spark, folder, "documents"), path, spec, end_id=2)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 3-word-shingle fingerprints differ in at most 2 bits."""
    return near_duplicates(_table(spark, folder, "documents"), words=3, radius=2)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and where it stands."""
    return find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), short_inside=True)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence text found in the documents, with its coverage and place."""
    return scan_licenses(_table(spark, folder, "documents"))


def word_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return encode_digests(_table(spark, folder, "documents"), tokenizer_spec(None, "word_bpe_49k.json"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings with equal labels and a cosine of at least 0.98."""
    return embedding_dedup.near_duplicates(_table(spark, folder, "embeddings"), threshold=0.98)


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation rendered from the side of each speaker, with the spans to train on."""
    return render_perspectives(_table(spark, folder, "conversations"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(_table(spark, folder, "pages"))


def line_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is worth keeping once its poor lines are gone."""
    return clean_lines(_table(spark, folder, "documents").select("doc_id", "text")).drop("text", "cleaned")


def filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each source in each of the 120 orders in which they can be applied."""
    return audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def token_links(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, with a digest of the aligned groups."""
    spec, model = tokenizer_spec(None, "byte_bpe_50k.json"), piece_model(None, "piece_bpe_32k.model")
    aligned = align_tokens(_table(spark, folder, "documents"), spec, model, digests=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")
