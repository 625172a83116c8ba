"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame; all but the
last return the columns of ``documents``.  Between stages the documents are
written as Parquet, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailwag.llm import language, mixing, packing, quality, simhash
from tailwag.llm.rows import ROW_KEY, row_key, without
from tailwag.session import checkpoint_dir

#: A language found with this score or more is trusted over a document's label.
SURE = 0.8


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in no language (no text or no letter); name the language of all others.

    The language found replaces a label where its score is at least
    ``SURE``, and stands wherever a label is missing.  Where the corpus has no
    labels to learn from, documents keep the ``lang`` they have.
    """
    model = language.train(docs)
    found = docs.where(language.LETTERS).select(
        F.struct(*docs.columns).alias("row"), language.language_of(F.col("text"), model).alias("found"))
    lang, label = F.nullif("found.lang", F.lit(language.UNKNOWN)), F.nullif("row.lang", F.lit(language.UNKNOWN))
    named = F.when(F.col("found.score") >= SURE, lang).otherwise(F.coalesce(label, lang, "row.lang"))
    return found.select(F.col("row").withField("lang", named).alias("row")).select("row.*")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or don't read like their language."""
    rejected = quality.judge_quality(docs).where(~F.col("kept")).select(*ROW_KEY)
    return without(docs, rejected, row_key("doc_id", "lang", "text"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one(docs, shingle=4, radius=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents until the sources meet their weights."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into pieces and place these in sequences of 1024 tokens."""
    return packing.pack(docs)


STAGES = [
    ("language identification", identify_language),
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces, read from the shared checkpoint folder."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
