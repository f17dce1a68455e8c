"""Word-wise encoding against the tokenizers library on whole texts made up here."""

import os
import random
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from meterwise.llm import word_bpe

ROWS = "doc_id long, text string, chunk string, word string"
TEXTS = [
    None, "", " \n\t ", "It's  'tis\r\n\r\n x", "Áb ́c ΑΣ ΣΑ İstanbul ŉ ﬁ\u0085q r", "é中文字😀 12½ 3rd",
    "<|endoftext|>x <|ENDOFTEXT|>", "\x1ca\x1db ​", "letters" * 20_000, "word " * 30_000, "same same", "same same",
]


@pytest.fixture(scope="module")
def definition():
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()


def test_ids_and_decoded_text_equal_the_library(spark, definition, monkeypatch):
    rng = random.Random(3)
    parts = ["the", "Rain,", "ran's", "42nd", "über", "\n", " ", "(so)", "ÉTÉ", " ", "…"]
    texts = TEXTS + [" ".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(200)]
    documents = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(texts)], ROWS).repartition(3)
    coded = word_bpe.decode_by_piece(word_bpe.encode_by_word(documents, definition), definition).collect()
    library = Tokenizer.from_str(definition)
    assert sorted(r.doc_id for r in coded) == list(range(len(texts)))
    for row in coded:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_empty_table_and_repeated_rows(spark, definition):
    assert word_bpe.encode_by_word(spark.createDataFrame([], ROWS), definition).count() == 0
    twice = spark.createDataFrame([(None, "a b", "", ""), (None, "a b", "", ""), (1, "a b", "", "")], ROWS)
    assert len({bytes(r.ids) for r in word_bpe.encode_by_word(twice, definition).collect()}) == 1
    assert word_bpe.encode_by_word(twice, definition).count() == 3


def test_a_tokenizer_with_its_own_decoder_is_refused(spark, definition):
    with pytest.raises(ValueError):
        word_bpe.decode_by_piece(spark.createDataFrame([(b"",)], "ids binary"), definition.replace('"decoder":null', '"decoder":{}').replace('"decoder": null', '"decoder": {}'))
