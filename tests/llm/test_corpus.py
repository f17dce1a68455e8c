"""Corpus operators against brute force, exact round trips and held-out labels, on rows made up here."""

import hashlib
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from meterwise.llm import bpe, language_model, packing
from meterwise.llm.components import connected_components
from meterwise.llm.elias_fano import EliasFano
from meterwise.llm.jobs import rank_lines
from meterwise.llm.language_id import fit_languages, identify_languages
from meterwise.llm.language_model import score_texts
from meterwise.llm.lattice import near_duplicate_vectors
from meterwise.llm.meetings import meetings
from meterwise.llm.pretokens import SPLIT_PATTERN, read_ranks, word_encoder
from meterwise.llm.quality import fit_quality, quality
from meterwise.llm.secret_scan import fit_random_strings, redacted, secret_spans
from meterwise.llm.simhash import near_duplicates
from meterwise.llm.topk import nearest_vectors
from meterwise.llm.toxicity import fit_toxicity, toxicity

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, component string, score string"
WORDS = "the river ran over old stones while two birds sang about rain and bread near a quiet mill".split()
RUDE = "dolt nitwit blockhead".split()


def prose(rng, count):
    return " ".join(rng.choice(WORDS) for _ in range(count))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with odd ones among them; two columns have names that the operators use themselves."""
    rng = random.Random(5)
    texts = [prose(rng, rng.randrange(5, 80)) for _ in range(150)]
    texts += [None, "", " \n\t ", "'", "it's  'tis\r\n\r\n x", "é中😀 12½", "word " * 30_000, texts[0], texts[0].upper(), "A"]
    return [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}.org", None if i % 5 == 0 else len(t or ""), "x", "y") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3, "doc_id")


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENTS)


@pytest.fixture(scope="module")
def encoding():
    return tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(rank_lines()), special_tokens={})


def test_distinct_word_ids_equal_the_tokenizers(encoding):
    from tokenizers import Tokenizer

    rng = random.Random(1)
    letters = "ab's tre ve'll'd'm  \n\t\r\x0b\x1c\x85   12½é中😀.,!?-_'''"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(30))) for _ in range(3000)]
    ids, at = word_encoder(rank_lines()).text_ids(pa.array(texts))
    got = [ids[a:b].tolist() for a, b in zip(at, at[1:], strict=False)]
    assert got == [encoding.encode_ordinary(t) for t in texts]
    other = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert got == [e.ids for e in other.encode_batch(texts, add_special_tokens=False)]


def test_encoding_round_trip(documents, nothing, rows, encoding):
    coded = bpe.decode_ids(bpe.encode_documents(documents, rank_lines()), rank_lines()).collect()
    want = {i: t or "" for i, t, *_ in rows}
    assert {r.doc_id: bytes(r.decoded).decode() for r in coded} == want and len(coded) == len(rows)
    assert all(np.frombuffer(bytes(r.ids), "<u4").tolist() == encoding.encode_ordinary(want[r.doc_id]) for r in coded)
    assert bpe.encode_documents(nothing, rank_lines(), decoded=True).count() == 0


def test_packing_keeps_every_id_and_meets_the_bound(documents, nothing, rows, encoding):
    pieces = packing.pack_documents(documents, rank_lines()).toPandas().sort_values(["doc_id", "piece"])
    for i, text, *_ in rows:
        ids = np.array([*encoding.encode_ordinary(text or ""), packing.END_ID], "<u4")
        own = pieces[pieces.doc_id == i]
        assert own.length.sum() == len(ids) and (own.start == own.length.cumsum() - own.length).all()
        assert [ids[s : s + n].tobytes() for s, n in zip(own.start, own.length, strict=True)] == [bytes(x) for x in own.ids]
    placed = pieces.sort_values(["sequence_id", "offset"]).groupby("sequence_id").length
    assert (placed.cumsum() - pieces.length).sort_index().eq(pieces.offset.sort_index()).all() and placed.sum().max() <= 2048
    assert placed.ngroups == packing.fewest_sequences(pieces.length.to_numpy(), 2048)
    assert packing.pack_documents(nothing, rank_lines()).count() == 0
    twice = packing.pack_documents(documents.where("doc_id < 20").unionByName(documents.where("doc_id < 20")), rank_lines())
    assert twice.count() == 2 * twice.select("doc_id", "piece").distinct().count()


def test_simhash_groups_equal_brute_force(documents, nothing, rows):
    def fingerprint(text):
        words = bytes(b + 32 if 65 <= b <= 90 else b for b in (text or "").encode()).split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
        return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t, *_ in rows}
    group = {i: i for i in prints}
    for _ in prints:
        group = {a: min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4) for a in prints}
        if all(group[group[a]] == group[a] for a in group):
            break
    got = near_duplicates(documents).collect()
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in got} == {i: (prints[i], group[i]) for i in prints}
    assert near_duplicates(nothing).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(60).select((F.col("id") + 1).alias("a"), F.col("id").alias("b"))
    found = connected_components(links).collect()
    assert len(found) == 61 and {r.component for r in found} == {0}


def test_elias_fano_reads_and_searches():
    rng = np.random.default_rng(1)
    for size, universe in ((1, 5), (50, 60), (1000, 10**6), (5000, 5200)):
        values = np.unique(rng.integers(0, universe, size))
        coded = EliasFano.of(values)
        assert (coded.get(np.arange(len(values))) == values).all()
        asked = rng.integers(0, values[-1] + 1, 500)
        place, equal = coded.successor(asked)
        assert (place == np.searchsorted(values, asked)).all() and (equal == np.isin(asked, values)).all()


def test_language_model_equals_brute_force(spark, documents, nothing, rows, monkeypatch):
    """Every n-gram counts, also those seen once and those of words too rare to be shared."""
    monkeypatch.setattr(language_model, "SHARED_WORDS", 12)
    tokens = {i: [*"".join(c.lower() if c < "\x80" else c for c in t or "").encode().split(), None] for i, t, *_ in rows}
    counts = Counter(
        tuple(own[at - k : at + 1]) for i, own in tokens.items() if zlib.crc32(str(i).encode()) % 10 for at in range(len(own)) for k in range(min(at, 2) + 1)
    )
    words = {g: n for g, n in counts.items() if len(g) == 1}
    total, sizes = sum(words.values()), Counter(words.values())
    lowered = min(sizes[1] / (sizes[1] + 2 * sizes[2]), 0.9)

    def probability(gram):
        if len(gram) == 1:
            return (counts[gram] - lowered if counts[gram] else lowered * len(words)) / total
        seen, shorter = counts[gram[:-1]], probability(gram[1:])
        new = 3 * seen**0.8
        return (counts[gram] + new * shorter) / (seen + new) if seen else shorter

    assert sum(n == 1 for g, n in counts.items() if len(g) == 3) > 100
    got = score_texts(documents).collect()
    assert len(got) == len(rows)
    for r in got:
        own = tokens[r.doc_id]
        base = sum(math.log10((counts[w,] + 0.1) / (total + 0.1 * (len(words) + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w,] > 0 for w in own), total)
        assert r.base_score == pytest.approx(base, abs=1e-6)
        assert r.score == pytest.approx(sum(math.log10(probability(tuple(own[max(0, at - 2) : at + 1]))) for at in range(len(own))), rel=1e-3)
    assert score_texts(nothing).count() == 0
    with pytest.raises(ValueError, match="order"):
        score_texts(nothing, order=1)
    assert score_texts(documents, order=4).where("score < 0").count() == len(rows)


def test_regular_long_words_stay_apart(spark, encoding):
    """Two made-up words of 1024 letters that a polynomial modulo 2**64 cannot tell apart."""
    one = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    texts = [one, one.translate(str.maketrans("ab", "ba"))]
    documents = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").coalesce(1)
    coded = {r.doc_id: bytes(r.ids) for r in bpe.encode_documents(documents, rank_lines()).collect()}
    packed = {r.doc_id: np.frombuffer(bytes(r.ids), "<u4")[:-1].tobytes() for r in packing.pack_documents(documents, rank_lines()).collect()}
    assert coded == packed == {i: np.array(encoding.encode_ordinary(t), "<u4").tobytes() for i, t in enumerate(texts)}


def test_classifiers_on_held_out_rows(spark, nothing):
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(900):
        rude, bad = i % 4 == 0, i % 3 == 0
        words = prose(rng, 40).split()
        if rude:
            words[rng.randrange(40)] = rng.choice(RUDE)
        text = " ".join(f"{w}%%%" for w in words).upper() if bad else " ".join(words)
        rows.append((i, text, "en", "s", len(text), "", ""))
        labels.append((i, int(not bad), int(rude)))
    rows += [(-1, None, None, None, None, None, None), (-2, "", "", "", 0, "", "")]
    documents, known = spark.createDataFrame(rows, DOCUMENTS).withColumn("target", F.lit("own")), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    scored = documents.select("doc_id", toxicity(fit_toxicity(documents, known)).alias("t"), quality(fit_quality(documents, known)).alias("q"))
    got = {r.doc_id: r for r in scored.collect()}
    held_out = [x for x in labels if zlib.crc32(str(x[0]).encode()) % 5 == 0]
    assert np.mean([(got[i].t >= 0.5) == bool(t) for i, _, t in held_out]) > 0.95
    assert np.mean([(got[i].q >= 0.3) == bool(q) for i, q, _ in held_out]) > 0.95
    assert all(0 <= r.t <= 1 and 0 <= r.q <= 1 for r in got.values()) and len(got) == len(rows)
    assert nothing.select(toxicity(fit_toxicity(nothing, known)), quality(fit_quality(nothing, known))).count() == 0


def test_languages_from_text_declaration_and_host(spark, nothing):
    rng = random.Random(3)
    french = "le chat dort sur la chaise rouge pendant que nous mangeons du pain avec eux".split()
    rows = [(i, prose(rng, 20) if i % 2 else " ".join(rng.choice(french) for _ in range(20)), "en" if i % 2 else "fr", "h.org", 1, "", "") for i in range(80)]
    rows += [(100, rows[0][1], "en", None, 1, "", ""), (101, None, "en", None, 1, "", ""), (102, "12 34", "en", "h.org", 1, "", ""), (103, "A.", "en", "h.org", 1, "", "")]
    documents = spark.createDataFrame(rows, DOCUMENTS)
    model = fit_languages(documents.where("doc_id < 100"))
    got = {r.doc_id: r for r in identify_languages(documents, model, F.col("text"), F.col("lang"), F.col("source")).collect()}
    assert all(got[i].language == ("en" if i % 2 else "fr") for i in range(80))
    assert got[100].language == "fr" and got[103].language == "en" and got[103].accepted
    assert not got[101].accepted and got[102].language == "und"
    assert identify_languages(nothing, fit_languages(nothing), F.col("text"), F.col("lang"), F.col("source")).count() == 0


def test_every_declared_language_is_learnt_and_others_stay_unknown(spark):
    """Made-up languages, each with letters and words of its own."""
    rng = random.Random(6)
    names = [f"{a}{b}" for a in "abcdefg" for b in "hijklmnopqr"]
    words = {n: ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(6)) for _ in range(12)] for n in [*names, "zh", "pt", None]}
    tags = {"zh": "zh-CN", "pt": "PT"}
    rows = [(i, " ".join(rng.choice(words[n]) for _ in range(60)), tags.get(n, n), "h.org", 1, n, "") for i, n in enumerate([*words] * 6)]
    documents = spark.createDataFrame(rows, DOCUMENTS)
    model = fit_languages(documents)
    found = identify_languages(documents, model, F.col("text"), F.lit(None).cast("string"), F.col("source")).collect()
    assert len(words) > 65 and {(r.component or "und", r.language, r.accepted) for r in found} == {(n or "und", n or "und", n is not None) for n in words}


def test_secrets_are_found_and_redacted(spark, nothing):
    # Made-up credentials; none of them opens anything.
    digest = hashlib.sha1(b"made up").hexdigest()
    texts = [f'é token = "{digest}" end', "AKIA" + "Q7" * 8, "password: short", None, "", "configuration_loader transformations identifier_names " * 50, f"key {digest.upper()} end", f"key {digest[:16]}-qZxKvWjTqXgPzRkB end"]
    documents = spark.createDataFrame([(i, t, "", "", 0, "", "") for i, t in enumerate(texts)], DOCUMENTS)
    model = fit_random_strings(documents)
    got = {r.doc_id: r for r in documents.select("doc_id", secret_spans(model).alias("found"), redacted(model).alias("clean")).collect()}
    spans = {i: [tuple(s) for s in r.found] for i, r in got.items()}
    assert spans[0] == [("assign", 2, 51), ("hex", 11, 51)] and spans[1] == [("access", 0, 20)]
    assert spans[2] == spans[3] == spans[4] == spans[5] == [] and spans[6] == [("random", 4, 44)]
    assert spans[7] == [("hex", 4, 20), ("random", 4, 37)] and got[7].clean == "key [secret] end"
    assert got[0].clean == 'é [secret]" end' and got[3].clean is None and got[5].clean == texts[5]
    assert nothing.select(secret_spans(fit_random_strings(nothing))).count() == 0


def test_long_lists_of_secrets(spark):
    """A made-up checksum list of two megabytes: every line is a known secret, and none is reported twice."""
    lines = [hashlib.sha256(str(i).encode()).hexdigest() for i in range(30_000)]
    documents = spark.createDataFrame([(0, "\n".join(lines))], "doc_id long, text string")
    found = documents.select(secret_spans(fit_random_strings(documents)).alias("found")).first().found
    assert [(s.kind, s.start, s.end) for s in found] == [("hex", 65 * i, 65 * i + 64) for i in range(len(lines))]


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    near = rng.normal(size=(1, 16)) + rng.normal(size=(60, 16)) * 0.15
    values = np.concatenate([rng.normal(size=(200, 16)), near, near[:3]]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    odd = [(900, None), (901, [0.0] * 16), (902, [None] * 16), (903, [float("nan")] * 16), (904, [1.0, 2.0]), (905, [])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    exact = values.astype(np.float64)

    whole = np.floor(exact * 256)
    want = set()
    for q in range(0, len(whole), 50):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(len(scores)), -scores)) if i != q][:5]
        want |= {(q, k + 1, int(i), int(scores[i])) for k, i in enumerate(order)}
    queries = vectors.where("vec_id % 50 = 0 and vec_id < 900")
    zero = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert {tuple(r) for r in nearest_vectors(zero.unionByName(vectors.where("vec_id > 901")), queries.unionByName(queries)).collect()} == want

    unit = exact / np.linalg.norm(exact, axis=1)[:, None]
    linked = unit @ unit.T >= 0.9
    got = {r.vec_id: r for r in near_duplicate_vectors(vectors).collect()}
    assert len(got) == len(rows) + len(odd) and all(got[i].n_links == 0 and got[i].kept for i, _ in odd)
    found = sum(got[i].n_links for i in range(len(rows)))
    assert 0.9 * (linked.sum() - len(rows)) <= found <= linked.sum() - len(rows)
    assert got[260].component_id == got[200].component_id == 200 and not got[260].kept


def test_group_sizes_are_not_broadcast(spark, capsys):
    rows = spark.range(40).select((F.col("id") % 3).alias("key"), F.col("id").alias("member"))
    met = meetings(rows, "key", "member", 100)
    assert met.count() == 40
    capsys.readouterr()
    met.explain()
    assert "Broadcast" not in capsys.readouterr().out
