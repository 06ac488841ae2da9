"""Every operator on documents takes odd rows: nulls, empty and very long texts, repeats, clashing columns, no rows."""

import os

import pytest
from pyspark.sql import functions as F

from ferry.llm.language_mixture import identify_languages, learn_languages
from ferry.llm.merkle_fingerprint import fingerprint_documents, with_next_document
from ferry.llm.near_duplicates import near_duplicates
from ferry.llm.pair_encoding import PAIR_TOKENIZER
from ferry.llm.pair_encoding import encode_documents as encode_pairs
from ferry.llm.piece_encoding import PIECE_MODEL, encode_documents
from ferry.llm.repeated_text import remove_repeated_text
from ferry.llm.secret_ownership import find_secrets
from ferry.llm.sequence_packing import WORD_TOKENIZER, pack_documents
from ferry.llm.term_disclosure import find_personal_data
from ferry.llm.word_runs import periodic_runs


def _model(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _languages(docs):
    return identify_languages(docs, *learn_languages(docs))


OPERATORS = {
    "repeated_text": remove_repeated_text,
    "languages": _languages,
    "secrets": find_secrets,
    "packing": lambda docs: pack_documents(docs, _model(WORD_TOKENIZER)).where("piece = 0"),
    "personal_data": find_personal_data,
    "fingerprints": fingerprint_documents,
    "next_document": lambda docs: with_next_document(docs.select("doc_id", "text"), ["text"]),
    "pieces": lambda docs: encode_documents(docs, _model(PIECE_MODEL)),
    "pairs": lambda docs: encode_pairs(docs, _model(PAIR_TOKENIZER)),
    "word_runs": periodic_runs,
    "near_duplicates": near_duplicates,
}
LONG = "word of a very long text " * 20_000
# Columns named as the operators name their own; texts are made up for the test.
COLUMNS = ("doc_id long, text string, lang string, source string, id string, row string, key string, value string, "
           "ids string, length string, component string, block string, spans string, runs string")
ROWS = [(1, None, None, None), (2, "", "en", "a"), (3, "  \n ", "en", None), (4, "plain words here", "en", "a"),
        (4, "plain words here", "en", "a"), (5, LONG, None, "b"), (6, "\0 ☃ é", "fr", "b")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(*row, *["x"] * 10) for row in ROWS], COLUMNS)


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_are_kept(odd, name):
    found = [r[0] for r in OPERATORS[name](odd).select("doc_id").collect()]
    expected = [row[0] for row in ROWS]
    assert sorted(found) == (sorted(set(expected)) if name == "near_duplicates" else expected)


@pytest.mark.parametrize("name", OPERATORS)
def test_no_rows_give_no_rows(odd, name):
    assert OPERATORS[name](odd.where(F.lit(False))).isEmpty()
