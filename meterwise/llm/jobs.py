"""Corpus jobs: one function per job, taking the session and the folder of Parquet tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.llm import bpe, packing
from meterwise.llm.language_id import declared_language, fit_languages, identify_languages, visible_text
from meterwise.llm.language_model import score_texts
from meterwise.llm.lattice import near_duplicate_vectors
from meterwise.llm.quality import fit_quality, quality
from meterwise.llm.sampling import in_fold
from meterwise.llm.secret_scan import fit_random_strings, secret_spans
from meterwise.llm.simhash import near_duplicates
from meterwise.llm.topk import nearest_vectors
from meterwise.llm.toxicity import fit_toxicity, toxicity
from meterwise.llm.vectors import usable
from meterwise.llm.whitening import fit_whitening, whitened_vectors
from meterwise.llm.word_bpe import decode_by_piece, encode_by_word
from meterwise.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
GOOD_QUALITY = 0.3


def rank_lines(folder: str | None = None) -> bytes:
    """The token ranks of the byte-level BPE vocabulary in ``folder`` (default: TOKENIZER_DIR)."""
    return Path(folder or os.environ["TOKENIZER_DIR"], RANK_FILE).read_bytes()


def pack_training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise all documents and pack them into sequences of at most 2048 tokens; a digest of each piece's ids."""
    packed = packing.pack_documents(read_table(spark, data_dir, "documents"), rank_lines())
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode all documents; digests of the ids and of the decoded bytes."""
    coded = bpe.encode_documents(read_table(spark, data_dir, "documents"), rank_lines(), decoded=True)
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from labels outside the held-out fifth."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_toxicity(documents, read_table(spark, data_dir, "labels"))
    scored = documents.select("doc_id", in_fold("doc_id", 5).alias("held_out"), toxicity(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from labels outside the held-out fifth."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_quality(documents, read_table(spark, data_dir, "labels"))
    scored = documents.select("doc_id", in_fold("doc_id", 5).alias("held_out"), quality(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_QUALITY).cast("int"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by fingerprints of four-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def search_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, among all others."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def group_similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def find_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document and web page of the corpus.

    Documents declare a language and name their source; pages declare one in
    their markup and have an address.
    """
    documents, pages = (read_table(spark, data_dir, name) for name in ("documents", "pages"))
    model = fit_languages(documents)
    nothing = F.lit(None).cast("long")
    records = documents.select(
        "doc_id", nothing.alias("page_id"), "text", F.col("lang").alias("declared"), F.col("source").alias("host")
    ).unionByName(
        pages.select(
            nothing.alias("doc_id"), "page_id", visible_text("html").alias("text"),
            declared_language("html").alias("declared"), F.try_parse_url("url", F.lit("HOST")).alias("host"),
        )
    )
    return identify_languages(records, model, F.col("text"), F.col("declared"), F.col("host")).drop("text")


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts and digest of the known forms, and all spans."""
    documents = read_table(spark, data_dir, "documents")
    found = documents.select("doc_id", secret_spans(fit_random_strings(documents)).alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("found", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id",
        *map(count, ("assign", "access", "hex")),
        F.sha2(listed(known), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def score_fluency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document, learnt from nine tenths of them."""
    return score_texts(read_table(spark, data_dir, "documents"))


def encode_and_decode_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode all documents with the word tokenizer; digests of the ids and of the decoded texts."""
    definition = Path(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER).read_text()
    coded = decode_by_piece(encode_by_word(read_table(spark, data_dir, "documents"), definition), definition)
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings, counted in steps of 1/64, on their 32 strongest whitened components."""
    vectors = read_table(spark, data_dir, "embeddings")
    counted = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    # Counted in steps, a NaN would become a number, so unusable vectors become NULL first.
    steps = vectors.withColumn("embedding", F.when(usable("embedding"), counted))
    return whitened_vectors(steps.where(usable("embedding")), fit_whitening(steps))
