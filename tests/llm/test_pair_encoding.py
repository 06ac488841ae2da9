"""Byte-pair ids and decoded texts against the tokenizers library."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from ferry.llm.pair_encoding import PAIR_TOKENIZER, SCANNED_CHARS, PairEncoder, encode_documents
from ferry.llm.sequence_packing import WordEncoder

CHARACTERS = [chr(c) for block in ((0, 0x530), (0x900, 0xA00), (0x1100, 0x1200), (0x1E00, 0x2100), (0xAC00, 0xAC40),
                                   (0x1F600, 0x1F640), *[(0x300, 0x370)] * 3) for c in range(*block)]
CHARACTERS += [" ", "\n", "İ", "Σ", "'s", "'LL", "<|endoftext|>", "<|"] * 20 + list("etaoin shrdlu") * 40
TEXTS = ["", "a<|endoftext|>b  <|startoftext|>", "<|ENDOFTEXT|>", " a\x1cb\x85c\xa0d\x0be\r\nf", "aİ̼b",
         "x" * 1_000, "abcab" * 500, "é" * 300 + "́", "word " * 5_000, "I'll don't, 1234 (ok)!"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], PAIR_TOKENIZER)


def test_ids_and_texts_equal_the_library(path):
    rng = random.Random(3)
    library, encoder = Tokenizer.from_file(path), PairEncoder(path)
    texts = TEXTS + ["".join(rng.choices(CHARACTERS, k=rng.randrange(1, 30))) for _ in range(10_000)]
    texts += ["".join(rng.choices("etaoin", k=n)) for n in (SCANNED_CHARS - 1, SCANNED_CHARS, SCANNED_CHARS + 1, 2_000)]
    for text, ids in zip(texts, encoder.encode(texts)):
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected, text[:100]
        assert encoder.decode(ids) == library.decode(expected, skip_special_tokens=False)


def test_whole_documents(spark, path):
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame([*enumerate(TEXTS), (90, None)], "doc_id long, text string")
    for row in encode_documents(docs, path).collect():
        ids = library.encode((TEXTS + [""] * 90)[row.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.decoded == library.decode(ids, skip_special_tokens=False)


def test_ids_for_packing_equal_the_library(path):
    rng = random.Random(4)
    library, encoder = Tokenizer.from_file(path), WordEncoder(path)
    texts = [*TEXTS, "J̌", "a" + "İ" + "̼"] + ["".join(rng.choices(CHARACTERS, k=rng.randrange(1, 25))) for _ in range(20_000)]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text[:100]
