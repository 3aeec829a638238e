"""The corpus operators applied to whole tables of a folder, one function per query."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import (
    byte_pairs,
    exact_dedup,
    html_text,
    language_id,
    near_duplicates,
    packing,
    quality,
    sharding,
    token_files,
    toxicity,
    vector_search,
)
from tablewright.llm.shipping import send_package
from tablewright.llm.tokens import broadcast_file, tokenizer_file
from tablewright.session import new_run_dir

SEQUENCE_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
SHARDS = [f"shard-{i:03d}" for i in range(64)]
TOXICITY_CATEGORIES = ("low_quality", "toxic")
TOXIC_FROM = 0.5
GOOD_FROM = 0.7
SEARCH_K = 5
# Every so manieth vector is a query.
QUERY_STEP = 50


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    send_package(spark)
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def _held_out() -> Column:
    """True for the quarter of the documents, by a checksum of their id, that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; the rest are held out."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    model = language_id.train(docs.where(~_held_out()))
    found = docs.select(
        "doc_id", _held_out().alias("held_out"), language_id.predictor(spark, model)("text").alias("found")
    )
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document the one that stays of its exact copies."""
    return exact_dedup.mark_copies(_table(spark, base_dir, "documents"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard of every document."""
    return sharding.place(_table(spark, base_dir, "documents").select("doc_id"), SHARDS)


def toxicity_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled documents with one 0/1 column per category, in chain order."""
    return _table(spark, base_dir, "labels").select(
        "doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic"
    )


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability of each category for every document, and whether it counts as toxic."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    chain = toxicity.train(docs, toxicity_labels(spark, base_dir), TOXICITY_CATEGORIES)
    found = docs.select(
        "doc_id", toxicity.predictor(spark, chain, TOXICITY_CATEGORIES)("text").alias("chance")
    )
    return found.select(
        "doc_id", F.col("chance.low_quality").alias("low_quality_score"),
        F.col("chance.toxic").alias("toxic_score"), (F.col("chance.toxic") >= TOXIC_FROM).alias("is_toxic"),
    )


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visible text of every web page."""
    pages = _table(spark, base_dir, "pages")
    return pages.select("page_id", "url", html_text.page_text("html").alias("text"))


def document_token_offsets(
    spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as token-id files and list where each one lies in them."""
    folder = new_run_dir(spark, "token-files")
    vocabulary = broadcast_file(spark, tokenizer_file(SEQUENCE_TOKENIZER, tokenizer_dir))
    token_files.write_token_files(_table(spark, base_dir, "documents"), vocabulary, folder)
    return token_files.read_token_offsets(spark, folder)


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    folder = new_run_dir(spark, "whole-vectors")
    vector_search.whole_vectors(_table(spark, base_dir, "embeddings")).write.parquet(folder)
    vectors = spark.read.parquet(folder)
    return vector_search.top_products(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0), SEARCH_K)


def document_token_round_trip(
    spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    ranks = broadcast_file(spark, tokenizer_file(MULTILINGUAL_RANKS, tokenizer_dir))
    coded = _table(spark, base_dir, "documents").select(
        "doc_id", byte_pairs.round_trip(ranks)(F.coalesce("text", F.lit(""))).alias("coded")
    )
    return coded.select(
        "doc_id", F.size("coded.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("coded.ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("coded.bytes", 256).alias("decoded_sha256"),
    )


def packed_sequences(
    spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """All documents packed into training sequences."""
    vocabulary = broadcast_file(spark, tokenizer_file(SEQUENCE_TOKENIZER, tokenizer_dir))
    return packing.pack(packing.pieces_of(_table(spark, base_dir, "documents"), vocabulary))


def near_copy_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document the smallest id of those it resembles: four-word shingles, 85 per cent."""
    return near_duplicates.components(_table(spark, base_dir, "documents"), words=4, percent=85)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability of every document to be of good quality; a quarter of them teach the model nothing."""
    folder = new_run_dir(spark, "text-statistics")
    docs = _table(spark, base_dir, "documents").select("doc_id", quality.describer()("text").alias("statistics"))
    docs.write.parquet(folder)
    docs = spark.read.parquet(folder)
    model = quality.train(docs.where(~_held_out()), _table(spark, base_dir, "labels"))
    score = quality.predictor(spark, model)("statistics")
    found = docs.select("doc_id", _held_out().alias("held_out"), score.alias("score"))
    return found.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))
