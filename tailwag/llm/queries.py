"""The operators applied to whole tables of a folder; each query takes (spark, tables_dir)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailwag.llm import (jaccard, language, lexical, mixing, nearest, packing, page_text, quality, sharding, simhash, token_counts,
                         url_rules, whitening)
from tailwag.llm.rows import bound_batches
from tailwag.session import checkpoint_dir

#: Rules of the url filter, as (verdict, host and start of the path).
URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"),
             ("block", "net/fr/")]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, without menus, notices, adverts and other parts beside it."""
    bound_batches(spark)
    tree = page_text.train_tree(spark)
    pages = _table(spark, tables_dir, "pages").select("page_id", "url", page_text.main_text(F.col("html"), tree).alias("text"))
    return pages.select("*", F.char_length("text").cast("long").alias("n_chars"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones; the rest show the accuracy."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))
    model = language.train(docs.where(~held_out).select("text", "lang"))
    found = docs.select("doc_id", held_out.alias("held_out"), language.language_of(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes in which the sources weigh 5, 2 and 1 in turn."""
    plan = mixing.plan_mix(_table(spark, tables_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's url is allowed, by its own rule or those of the urls it redirects to and from."""
    return url_rules.judge_urls(_table(spark, tables_dir, "pages"), URL_RULES)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tokens of every document, and which exceed a context of 2048."""
    return token_counts.count_tokens(_table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 40, seed: int = 11) -> DataFrame:
    """Write all documents into shuffled shards, and return where each lies in the files, with its shard among one more."""
    docs = _table(spark, tables_dir, "documents")
    folder = f"{checkpoint_dir(spark)}/shards-{uuid.uuid4()}"
    sharding.write_shards(docs, folder, shards=shards, seed=seed)
    text = F.col("row.text")
    return sharding.read_shards(spark, folder, docs.schema).select(
        "row.doc_id", sharding.size_of(text).alias("size"), F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot", sharding.shard_of(F.col("row.doc_id"), shards + 1, seed).alias("grown_shard"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches by inner product, among all vectors, of every vector whose id is divisible by 100."""
    return nearest.nearest(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of words, symbols and repeats of every document, and whether the quality rules keep it."""
    return quality.judge_quality(_table(spark, tables_dir, "documents")).drop(*quality.ROW_KEY)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents cut into pieces and packed into sequences of 1024 tokens, with a checksum of each piece's ids."""
    pieces = packing.pack(_table(spark, tables_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint and the group of near duplicates of every document."""
    groups = simhash.near_groups(_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on its four main directions, each scaled to variance 1; a deviation too large for a long is null."""
    white = whitening.whiten(_table(spark, tables_dir, "embeddings"))
    return white.withColumn("deviation", F.expr("try_cast(deviation as long)"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that best match the text of each benchmark item."""
    return lexical.best_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def jaccard_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of each document whose four-word shingles agree with others' to 85 percent."""
    return jaccard.like_sets(_table(spark, tables_dir, "documents")).select("doc_id", "n_shingles", "component_id")
