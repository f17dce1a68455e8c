"""Prepare a document corpus for language-model training, one stage after another.

Each stage takes the documents that the one before it kept and returns them
with its decisions applied; the last one returns packed training sequences.
Stages hand over Parquet tables, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.llm.jobs import GOOD_QUALITY, rank_lines
from meterwise.llm.language_id import fit_languages, identify_languages
from meterwise.llm.packing import pack_documents
from meterwise.llm.quality import fit_quality, quality
from meterwise.llm.secret_scan import fit_random_strings, redacted
from meterwise.llm.simhash import near_duplicates
from meterwise.session import fresh_dir
from meterwise.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told and correct the declared language of the others."""
    found = identify_languages(docs, fit_languages(docs), F.col("text"), F.col("lang"), F.col("source"))
    return found.where("accepted").withColumn("lang", F.col("language")).select(*docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    model = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality(model) >= GOOD_QUALITY)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates."""
    groups = near_duplicates(docs)
    copies = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; every document stays."""
    clean = docs.withColumn("text", redacted(fit_random_strings(docs)))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return pack_documents(docs, rank_lines())


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near_duplicates", one_of_each_group),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    folder = fresh_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
