"""Language identification by fusing the evidence of text, markup and address.

The text gives likelihoods from its character triples.  The language that the
record declares speaks for itself with a stated reliability.  The host it comes
from has a prior: the languages found there, smoothed by those of its address
suffix, which are smoothed by those of all records.  Bayes' rule joins them.
One more candidate stands for every language that was never declared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwise.llm.text import NON_LETTERS, WHITE_SPACE, range_sums, short_batches, text_bytes, text_slices
from meterwise.session import fresh_dir

BUCKETS = 1 << 16
ROWS_PER_LANGUAGE = 500
DECLARED_RIGHT = 0.95
SMOOTHING = 20.0
MIN_PROBABILITY = 0.5
UNKNOWN = "und"


_LETTERS = ~NON_LETTERS
_LETTERS[list(b"0123456789")] = False


def _triples(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed triples of bytes that are letters and spaces, not spaces alone, and the text borders between them."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    wide, letter = data.astype(np.uint32), _LETTERS[data]
    code = (wide[:-2] | wide[1:-1] << np.uint32(8) | wide[2:] << np.uint32(16)) * np.uint32(2654435761) >> np.uint32(16)
    plain = letter | WHITE_SPACE[data]
    keep = plain[:-2] & plain[1:-1] & plain[2:] & (letter[:-2] | letter[1:-1] | letter[2:])
    borders = offsets[1:-1]
    for back in (1, 2):
        at = borders - back
        keep[at[(at >= 0) & (at < len(keep))]] = False
    kept = np.concatenate([[0], np.cumsum(keep)])
    return code[keep].astype(np.int64), kept[np.minimum(offsets, len(keep))]


def language_code(declared: Column) -> Column:
    """The lower-case language of a declared tag such as ``zh-CN`` or ``PT``; NULL if it names none."""
    code = F.regexp_extract(F.lower(F.trim(declared)), "^([a-z]{2,3})(?:[-_].*)?$", 1)
    return F.when(~code.isin("", UNKNOWN), code)


def _has_letters(texts: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(texts)
    return range_sums(_LETTERS[data], offsets) > 0


@dataclass
class LanguageModel:
    """Log-probability of each triple in each language; the last one is ``UNKNOWN``."""

    languages: list[str]
    table: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> pa.Array:
        """Per text, one value for each language; NULL for texts without letters.

        Every byte is part of three triples, so their sum counts for a third.
        """
        rows, seen = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), bool)
        for first, part in text_slices(texts):
            triples, borders = _triples(part)
            for place, own in enumerate(self.table):
                rows[first : first + len(part), place] = range_sums(own[triples], borders) / 3
            seen[first : first + len(part)] = _has_letters(part)
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(self.languages)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.ravel()), mask=pa.array(~seen))


def fit_languages(documents: DataFrame, label: str = "lang") -> LanguageModel:
    """Learn the triples of each declared language from a bounded sample of documents.

    Takes ``ROWS_PER_LANGUAGE`` documents of every language, chosen by the hash
    of ``doc_id``.  The unknown language has half its triples from all languages
    together and half evenly from everywhere.  It also smooths the others, so a
    language beats it only by triples that were seen in that language.
    """
    coded = short_batches(documents).select("doc_id", language_code(F.col(label)).alias("_language")).where("_language is not null")
    counts = coded.groupBy("_language").count().collect()
    languages = sorted(name for name, _ in counts)
    if not languages:
        return LanguageModel([], np.zeros((0, BUCKETS), np.float32))
    places = {name: place for place, name in enumerate(languages)}
    # About twice the rows needed go on to the exact choice, however many documents a language has.
    twice = F.create_map(*[F.lit(x) for name, n in counts for x in (name, 2 * ROWS_PER_LANGUAGE / n)])
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    order = Window.partitionBy("_language").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        coded.where(drawn < twice[F.col("_language")])
        .withColumn("_turn", F.row_number().over(order))
        .where(F.col("_turn") <= ROWS_PER_LANGUAGE)
        .drop("_turn")
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            place = np.array([places[x] for x in batch.column("_language").to_pylist()], np.int64)
            for first, part in text_slices(batch.column("text")):
                triples, borders = _triples(part)
                own = np.repeat(place[first : first + len(part)], np.diff(borders))
                for one in np.unique(own).tolist():
                    totals[one] = totals.get(one, 0) + np.bincount(triples[own == one], minlength=BUCKETS)
        for one, counts in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([one]), pa.array([counts.tobytes()], pa.binary())], ["place", "counts"])

    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("_language", "text")
    totals = np.zeros((len(languages) + 1, BUCKETS))
    for place, counts in sample.repartition(1).mapInArrow(count, "place long, counts binary").collect():
        totals[place] += np.frombuffer(bytes(counts), np.int64)
    together = totals.sum(axis=0)
    unknown = (together / max(together.sum(), 1) + 1 / BUCKETS) / 2
    # The more different triples a sample still shows, the more of the language is unseen.
    totals += ((totals > 0).sum(axis=1, keepdims=True) + 1) * unknown
    return LanguageModel([*languages, UNKNOWN], np.log(totals / totals.sum(axis=1, keepdims=True)).astype(np.float32))


def _normalised(logs: Column) -> Column:
    """Probabilities from an array of logarithms."""
    top = F.array_max(logs)
    powers = F.transform(logs, lambda x: F.exp(x - top))
    return F.transform(powers, lambda x: x / F.aggregate(powers, F.lit(0.0), lambda a, b: a + b))


def _summed(share: str, places: int) -> Column:
    return F.array(*[F.sum(F.element_at(share, i + 1)) for i in range(places)])


def _smoothed(counts: str, prior: Column) -> Column:
    """Shares of the counts, with ``SMOOTHING`` records' worth of the prior."""
    total = F.aggregate(counts, F.lit(SMOOTHING), lambda a, b: a + b)
    return F.zip_with(counts, prior, lambda n, p: (n + p * SMOOTHING) / total)


def identify_languages(records: DataFrame, model: LanguageModel, text: Column, declared: Column, host: Column) -> DataFrame:
    """Add ``language``, its ``probability`` and ``accepted`` to every record.

    A record without letters, or in a language that the model does not know, has
    the language ``und`` and is not accepted, nor is one whose best language
    stays under ``MIN_PROBABILITY``.  A declared language that the model does not
    know speaks for the unknown one; none is no evidence.  A NULL host has the
    prior of all records.  Columns of these names are replaced.
    """
    places = len(model.languages)
    if not places:
        return records.withColumns({"language": F.lit(UNKNOWN), "probability": F.lit(0.0), "accepted": F.lit(False)})
    names = F.array(*map(F.lit, model.languages))
    likely = F.arrow_udf(model.log_likelihoods, "array<double>")(text)
    wrong = (1 - DECLARED_RIGHT) / max(places - 1, 1)
    code = language_code(declared)
    code = F.when(F.array_contains(names, code), code).when(code.isNotNull(), UNKNOWN)
    speaks = F.transform(names, lambda n: F.when(code.isNull(), 0.0).when(n == code, np.log(DECLARED_RIGHT)).otherwise(np.log(wrong)))
    read = records.withColumns({"_host": host, "_likely": likely, "_speaks": speaks})
    read = read.withColumn("_logs", F.zip_with("_likely", "_speaks", lambda a, b: a + b)).drop("_likely", "_speaks")

    hosts = (
        read.where("_logs is not null")
        .select("_host", _normalised(F.col("_logs")).alias("_share"))
        .groupBy("_host")
        .agg(_summed("_share", places).alias("_counts"))
        .withColumn("_suffix", F.substring_index("_host", ".", -1))
    )
    path = fresh_dir(records.sparkSession, "hosts")
    hosts.write.parquet(path)  # read three times below; the texts are not
    hosts = records.sparkSession.read.parquet(path)
    suffixes = hosts.groupBy("_suffix").agg(_summed("_counts", places).alias("_suffix_counts"))
    everywhere = suffixes.agg(_summed("_suffix_counts", places)).first()[0]
    even = np.full(places, 1 / places)
    overall = even if everywhere[0] is None else (np.array(everywhere) + even) / (sum(everywhere) + 1)
    overall = F.array(*[F.lit(float(x)) for x in overall])
    priors = hosts.where("_host is not null").join(suffixes, "_suffix").select(
        "_host", _smoothed("_counts", _smoothed("_suffix_counts", overall)).alias("_prior")
    )
    fused = F.zip_with("_logs", F.coalesce("_prior", overall), lambda a, b: a + F.log(b))
    judged = read.join(priors, "_host", "left").withColumn("_share", _normalised(fused))
    best = F.array_max("_share")
    found = F.coalesce(F.element_at(names, F.array_position("_share", best).cast("int")), F.lit(UNKNOWN))
    return judged.withColumns({
        "language": found,
        "probability": F.coalesce(best, F.lit(0.0)),
        "accepted": F.coalesce((best >= MIN_PROBABILITY) & (found != UNKNOWN), F.lit(False)),
    }).drop("_host", "_logs", "_prior", "_share")


def visible_text(html: str) -> Column:
    """The text of a page without its markup, scripts and styles."""
    hidden = r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>|<[^>]*>"
    return F.regexp_replace(html, hidden, " ")


def declared_language(html: str) -> Column:
    """The language that the page's root element names; NULL without one."""
    return F.nullif(F.regexp_extract(html, r"""(?i)<html\b[^>]*?\blang\s*=\s*["']?([a-z]{2,3})""", 1), F.lit(""))
