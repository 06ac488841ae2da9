"""The pipeline's stages on rows that repeat or share their id.  All texts are made up for the test."""

import random

import pytest

import corpus_pipeline
from ferry.llm.repeated_text import remove_repeated_text

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
SECRET = "password = abcdefgh12345678"


def prose(seed, words=40):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [(1, prose(1)), (2, prose(2)), (2, prose(2)), (3, prose(1)[:150] + prose(3)), (3, prose(4)), (4, f"{SECRET} {prose(5)}"),
             (4, prose(6)), (5, None), (None, prose(7)), (None, prose(8))]
    return spark.createDataFrame([(i, t, "en", "a", len(t or "")) for i, t in texts], COLUMNS)


def test_no_stage_loses_the_text_of_rows_that_share_an_id(spark, docs):
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        found = [r.text or "" for r in docs.collect()]
        assert len({r.doc_id for r in docs.collect()}) == len(found)
        for seed in range(1, 9):
            assert sum(prose(seed)[-60:] in text for text in found) == 1, (name, seed)
    assert not any("abcdefgh12345678" in text for text in found)
    packed = corpus_pipeline.pack(spark, docs, "").collect()
    assert len({r.doc_id for r in packed}) == len(packed) == len(found)


def test_removed_spans_belong_to_one_text(spark):
    rows = [(1, "x" * 102), (2, "x" * 60 + prose(1)), (2, prose(2)), (2, prose(2)), (None, "x" * 70)]
    found = remove_repeated_text(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = sorted(bytes(r.kept).decode() for r in found)
    assert len(found) == 5 and kept.count(prose(2)) == 2 and "x" * 70 in kept and any(text.endswith(prose(1)) for text in kept)
