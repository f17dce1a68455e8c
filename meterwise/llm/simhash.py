"""Near-duplicate texts by SimHash fingerprints and a self-join of binary tries.

A text's fingerprint has a bit set where more than half of its shingles' hashes
have it set.  Two fingerprints link if they differ in few bits.

Links are found by pigeonhole and trie.  The 64 bits are cut into blocks, of
which some must be equal in any linked pair, so fingerprints only meet under
the equal bits of some choice of blocks.  Those that meet form a binary trie
over the remaining bits, and the trie is joined with itself: pairs of nodes
descend together, add up the bits in which they differ, and stop once there
are too many.  Pairs of nodes whose fingerprints are all known to belong
together are left out, which keeps large groups of copies cheap.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.llm.components import connected_components, merge_labels
from meterwise.llm.meetings import grouped_tables, meetings
from meterwise.llm.text import no_nulls, short_batches
from meterwise.session import fresh_dir

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
EQUAL_BLOCKS = 3
ROWS_PER_MEETING = 20_000


def text_fingerprint(text: bytes, words: int) -> int:
    """SimHash of the ``words``-word shingles of a lower-cased text; 0 without words."""
    parts = text.split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(words, len(parts))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(parts) - width + 1].tolist(), ends[width - 1 :].tolist(), strict=True)
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], "<u8")
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 255):  # so many ones fit a byte
        bits = np.unpackbits(hashes[i : i + 255].view(np.uint8), bitorder="little").reshape(-1, 64)
        counts += np.add.reduce(bits, axis=0, dtype=np.uint8)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: str = "text", words: int = SHINGLE_WORDS) -> Column:
    """The text's 64-bit fingerprint as a signed long.

    A-Z are lower-cased and words are what ASCII white space separates; repeated
    shingles count as often as they occur.  A text with fewer words than a
    shingle is hashed whole; one without words, or NULL, gets 0.
    """

    def compute(texts: pa.Array) -> pa.Array:
        lowered = pc.ascii_lower(no_nulls(texts)).cast(pa.binary())
        found = np.fromiter((text_fingerprint(t.as_py(), words) for t in lowered), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return F.arrow_udf(compute, "long")(text)


def _equal_bits(distance: int, equal_blocks: int) -> list[int]:
    """Masks of 64 bits, one of which has no difference in any pair that links.

    The bits are cut into ``distance + equal_blocks`` blocks.  A linked pair
    differs in at most ``distance`` of them, so some ``equal_blocks`` are equal.
    """
    count = distance + equal_blocks
    borders = [round(64 * i / count) for i in range(count + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(borders, borders[1:], strict=False)]
    return [sum(chosen) for chosen in combinations(blocks, equal_blocks)]


def join_tries(keys: np.ndarray, borders: np.ndarray, distance: int) -> np.ndarray:
    """Group labels of keys that link within ``distance`` bits, for one trie per range of ``borders``.

    Keys are distinct and rise within each range, so a trie's node is a range
    of keys, and its children part where the next bit turns on.  The self-join
    runs once for each allowed number of differing bits, fewest first, and
    skips node pairs whose keys are all in one group already.
    """
    labels = np.arange(len(keys))
    for budget in range(distance + 1):
        a, a_end = borders[:-1], borders[1:]
        b, b_end, spent = a, a_end, np.zeros(len(a), np.int64)
        changes = np.concatenate([[0], np.cumsum(labels[1:] != labels[:-1])])
        for bit in range(63, -1, -1):
            ones = np.concatenate([[0], np.cumsum((keys >> np.uint64(bit)) & np.uint64(1))]).astype(np.int64)
            a_mid, b_mid = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
            two = a != b  # a node joined with itself has one mixed pair of children, not two
            a, a_end, b, b_end, spent = (
                np.concatenate(x)
                for x in (
                    (a, a_mid, a, a_mid[two]),
                    (a_mid, a_end, a_mid, a_end[two]),
                    (b, b_mid, b_mid, b[two]),
                    (b_mid, b_end, b_end, b_mid[two]),
                    (spent, spent, spent + 1, spent[two] + 1),
                )
            )
            keep = np.flatnonzero((a < a_end) & (b < b_end) & (spent <= budget) & ((a != b) | (a_end - a > 1)))
            a, a_end, b, b_end, spent = a[keep], a_end[keep], b[keep], b_end[keep], spent[keep]
            known = (changes[a_end - 1] == changes[a]) & (changes[b_end - 1] == changes[b]) & (labels[a] == labels[b])
            a, a_end, b, b_end, spent = a[~known], a_end[~known], b[~known], b_end[~known], spent[~known]
        labels = merge_labels(labels, a, b)
    return labels


def _join_meetings(distance: int):
    """Links that span the groups within each meeting: a fingerprint and its group's first one."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, borders in grouped_tables(batches, "meeting"):
            keys = table["print"].to_numpy().view(np.uint64)
            group = np.repeat(np.arange(len(borders) - 1), np.diff(borders))
            keys = keys[np.lexsort((keys, group))]
            labels = join_tries(keys, borders, distance)
            moved = np.flatnonzero(labels != np.arange(len(keys)))
            prints = keys.view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(prints[moved]), pa.array(prints[labels[moved]])], ["a", "b"])

    return join


def fingerprint_groups(prints: DataFrame, distance: int = MAX_DISTANCE, equal_blocks: int = EQUAL_BLOCKS) -> DataFrame:
    """Groups of the distinct values of ``print`` that linked pairs connect: ``node`` and ``component``.

    Raise ``equal_blocks`` by one for each hundredfold growth beyond some
    hundred million distinct fingerprints: fewer unrelated ones then meet.
    """
    masks = _equal_bits(distance, equal_blocks)
    choices = F.array(*[F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(m - (m >> 63 << 64)))) for i, m in enumerate(masks)])
    rows = prints.select("print").distinct().select("print", F.explode(choices).alias("meeting"))
    met = meetings(rows, "meeting", "print", ROWS_PER_MEETING)
    return connected_components(met.mapInArrow(_join_meetings(distance), "a long, b long"))


def near_duplicates(
    documents: DataFrame, words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE, equal_blocks: int = EQUAL_BLOCKS
) -> DataFrame:
    """Each document's ``fingerprint`` (16 hex digits) and ``component_id``, the smallest ``doc_id`` it is linked to.

    Links chain: a document belongs with every one it can reach.  Repeated rows
    are copies of each other.  An empty table gives an empty result; a NULL
    ``doc_id`` never names a component that holds another.
    """
    spark = documents.sparkSession
    path = fresh_dir(spark, "fingerprints")
    short_batches(documents).select("doc_id", fingerprint("text", words).alias("print")).write.parquet(path)
    prints = spark.read.parquet(path)
    groups = fingerprint_groups(prints, distance, equal_blocks)
    firsts = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    named = firsts.join(groups.hint("merge"), firsts["print"] == groups["node"], "left").select(
        "print", "first", F.coalesce("component", "print").alias("component")
    )
    least = named.groupBy("component").agg(F.min("first").alias("component_id"))
    placed = named.join(least.hint("merge"), "component").select("print", "component_id")
    return prints.join(placed.hint("merge"), "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
