"""Language identification as a mixture of languages, fitted to each document.

Labelled texts give every language the likelihood of its byte trigrams.  A document is then a mixture: each word comes
from one of the languages, in unknown proportions.  Expectation-maximisation estimates the proportions, and the set of
languages is chosen by penalised likelihood (each further language must gain more than the Bayesian information
criterion asks), so a stray name doesn't make a text bilingual.  All documents of a batch are fitted at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.sources.tables import read_table

SAMPLE_DOCS = 2_000  # labelled texts per language that the trigram counts come from, on average at most
UNDETERMINED = "und"
_BINS = 1 << 16
_ROUNDS = 10
_LETTER = re.compile(r"[^\W\d_]")  # and some numbers, such as fractions
_TO_SPACE = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def trigram_bins(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bins of all letters' trigrams (the letter in the middle), the first of each word, and each text's words.

    Returns (bins, word starts as places in ``bins``, words per text).  ASCII other than letters separates words.
    """
    raw = [text.lower().encode("utf-8", "replace").translate(_TO_SPACE) for text in texts]
    data = np.frombuffer(b" " + b" ".join(raw) + b"  ", np.uint8)
    letter = data[1:-1] != 32
    a, b, c = (data[i:len(data) - 2 + i].astype(np.uint32) for i in range(3))
    bins = (((a << 16 | b << 8 | c) * np.uint32(2654435761)) >> np.uint32(16))[letter]
    first = letter & (data[:-2] == 32)
    starts = (np.cumsum(letter) - 1)[first]
    ends = np.cumsum([len(x) + 1 for x in raw])
    words = np.diff(np.concatenate([[0], np.cumsum(first)])[np.concatenate([[0], np.minimum(ends, len(first))])])
    return bins, starts, words


def fit_mixtures(likelihood: np.ndarray, words: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Proportions of the ``allowed`` languages in each document, and the log-likelihood they reach.

    ``likelihood`` holds each word's likelihood by language, scaled to a largest value of 1.
    """
    share = allowed / allowed.sum(1, keepdims=True)
    starts = np.concatenate([[0], np.cumsum(words)[:-1]])
    for _ in range(_ROUNDS):
        joint = likelihood * np.repeat(share, words, 0)
        total = joint.sum(1, keepdims=True)
        share = np.add.reduceat(joint / np.maximum(total, 1e-300), starts, 0) / words[:, None]
    total = (likelihood * np.repeat(share, words, 0)).sum(1)
    return share, np.add.reduceat(np.log(np.maximum(total, 1e-300)), starts)


def choose_mixtures(likelihood: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Each document's proportions over the language set with the best penalised likelihood."""
    n = likelihood.shape[1]
    share, _ = fit_mixtures(likelihood, words, np.ones((len(words), n)))
    order = np.argsort(np.argsort(-share, 1, kind="stable"), 1)  # 0: the largest share
    best, score = None, None
    for k in range(1, n + 1):
        share, fit = fit_mixtures(likelihood, words, (order < k).astype(float))
        fit = fit - (k - 1) * np.log(words + 1.0)
        if best is None:
            best, score = share, fit
        else:
            better = fit > score
            best[better], score = share[better], np.maximum(score, fit)
    return best


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    sample_docs: int = SAMPLE_DOCS) -> tuple[list[str], np.ndarray]:
    """Languages and the log-likelihood of each trigram bin, from about ``sample_docs`` texts per language.

    Texts are drawn by a hash, so a run repeats; rows without a text or a language teach nothing.  What reaches the
    driver is one count per language and bin.
    """
    rows = labelled.select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang"))
    rows = rows.where("text is not null and lang is not null")
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return [], np.zeros((_BINS, 0))
    part = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample_docs / n))))
    drawn = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < part[F.col("lang")] * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), _BINS), np.int64)
        place = {lang: i for i, lang in enumerate(languages)}
        for batch in batches:
            texts, langs = (batch.column(i).to_pylist() for i in (0, 1))
            for lang in set(langs):
                bins, _, _ = trigram_bins([t for t, l in zip(texts, langs) if l == lang])
                counts[place[lang]] += np.bincount(bins, minlength=_BINS)
        lang, bin_ = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(lang.astype(np.int32)), pa.array(bin_.astype(np.int32)),
                                          pa.array(counts[lang, bin_])], names=["lang", "bin", "n"])

    found = drawn.mapInArrow(count, "lang int, bin int, n bigint").groupBy("lang", "bin").agg(F.sum("n").alias("n"))
    found = found.toPandas()
    counts = np.full((_BINS, len(languages)), 0.1)
    counts[found["bin"], found["lang"]] += found["n"]
    return languages, np.log(counts / counts.sum(0))


def identify_languages(docs: DataFrame, languages: list[str], trigrams: np.ndarray, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """(id, languages, shares), one row per row of ``docs``: the languages of each whole text, largest share first.

    Both arrays are empty if the text is null or has no letter, or if no language was learned.  Other columns are not
    read.
    """
    table = trigrams.astype(np.float32)

    def fit(texts: list[str]) -> Iterator[tuple[list[str], list[float]]]:
        bins, starts, words = trigram_bins(texts)
        has = np.flatnonzero(words)
        mixed = {}
        if len(has) and languages:
            fits = np.add.reduceat(table[bins], starts, 0).astype(float)
            share = choose_mixtures(np.exp(fits - fits.max(1, keepdims=True)), words[has])
            for i, row in zip(has.tolist(), share):
                order = [j for j in np.argsort(-row, kind="stable") if row[j] > 1e-3]
                mixed[i] = [languages[j] for j in order], [min(1.0, float(row[j])) for j in order]
        for i, text in enumerate(texts):
            has_letter = any(m.group().isalpha() for m in _LETTER.finditer(text))
            yield mixed.get(i, ([], [])) if has_letter else ([], [])

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                names, shares = zip(*fit([text or "" for text in part.column(1).to_pylist()]))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(names, pa.list_(pa.string())),
                                                  pa.array(shares, pa.list_(pa.float64()))],
                                                 names=["id", "languages", "shares"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(identify, "id bigint, languages array<string>, shares array<double>").withColumnRenamed("id", id_col)


def held_out(id_col: str = "doc_id"):
    """Whether a document is kept from learning, for measuring accuracy on it: a quarter of all, by a checksum."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The main language of each document and its share of the text."""
    docs = read_table(spark, tables, "documents")
    languages, trigrams = learn_languages(docs.where(~held_out()))
    found = identify_languages(docs, languages, trigrams)
    return found.select("doc_id", held_out().alias("held_out"),
                        F.coalesce(F.get("languages", F.lit(0)), F.lit(UNDETERMINED)).alias("lang_pred"),
                        F.coalesce(F.get("shares", F.lit(0)), F.lit(0.0)).alias("score"), "languages", "shares")
