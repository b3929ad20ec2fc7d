"""From raw documents to packed training sequences, in five stages.

Every stage is a function of (spark, docs, sf_dir). It works on all documents that the
stage before it kept and returns those it keeps, with their columns; the last returns the
packed pieces. ``sf_dir`` holds the further tables that a stage reads (``labels``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlake.llm.exact_copies import drop_copies
from revlake.llm.language import drop_unknown_languages, fit_languages
from revlake.llm.ngram_links import drop_near_copies
from revlake.llm.packing import pack_documents
from revlake.llm.storage import stored
from revlake.llm.toxicity import drop_toxic, fit_toxicity


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any text in a language."""
    return drop_unknown_languages(docs, fit_languages(docs))


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents."""
    return drop_toxic(docs, fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group with the same text."""
    return drop_copies(docs)


def keep_unlike(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return drop_near_copies(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", keep_clean),
    ("exact copies", keep_first_copies),
    ("near copies", keep_unlike),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each writes its result for the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
