"""Join of near-duplicate documents on their word shingles, with Bayesian candidate pruning.

Two texts are linked if the Jaccard similarity of their sets of five-word shingles is at least 0.8.

1. Equal texts are collapsed first: one document stands for all its copies.
2. MinHash bands put similar texts into common buckets (a pair at the threshold is missed once in 20 million).
   Documents that are connected through buckets form a candidate group; no pair is written out for that.
3. Within a group, pairs compare their MinHash values a few at a time.  After each step, a pair is dropped if the
   posterior probability that it reaches the threshold has fallen below a tolerance; what is left is verified on the
   shingle sets.  Each document's links are counted, and linked documents are joined into classes.

Groups of any size are cut into blocks, and each pair of blocks is a task of its own, so that a group never has to fit
into one task.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.stored import stored
from ferry.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 32, 4
STEP = 16  # MinHash values compared between two looks at the posterior
TOLERANCE = 1e-5
BLOCK_TEXTS, BLOCK_CHARS = 4_096, 1 << 24

_RNG = np.random.default_rng(20)
_BYTE = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_PLACE = _RNG.integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_HASHES = _RNG.integers(1, 1 << 63, BANDS * BAND_ROWS, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all texts' shingles, and how many each text has.

    Words are what white space separates.  A text of one to four words has one shingle, all of it; one without words has
    none.
    """
    raw = [text.encode("utf-8", "replace") for text in texts]
    data = np.frombuffer(b" " + b" ".join(raw) + b" ", np.uint8)
    inside = data > 32
    first = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    ends = np.cumsum([0] + [len(x) + 1 for x in raw])
    words = np.diff(np.searchsorted(first, ends + 1))
    if not len(first):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    length = np.diff(np.append(first, len(data)))
    power = np.cumprod(np.full(int(length.max()), _BASE), dtype=np.uint64)
    place = np.arange(first[0], len(data)) - np.repeat(first, length)
    value = np.where(inside[first[0]:], _BYTE[data[first[0]:]] * power[place], np.uint64(0))
    word = np.append(_mixed(np.add.reduceat(value, first - first[0])), np.zeros(SHINGLE_WORDS, np.uint64))
    shingles = np.where(words >= SHINGLE_WORDS, words - SHINGLE_WORDS + 1, np.minimum(words, 1))
    starts = np.cumsum(words) - words
    at = np.repeat(starts - (np.cumsum(shingles) - shingles), shingles) + np.arange(shingles.sum())
    own = np.repeat(np.minimum(words, SHINGLE_WORDS), shingles)
    total = np.zeros(len(at), np.uint64)
    for i in range(SHINGLE_WORDS):
        total += np.where(i < own, word[at + i], np.uint64(0)) * _PLACE[i]
    return _mixed(total), shingles


def minhashes(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A row of MinHash values for each text that has shingles."""
    starts = (np.cumsum(counts) - counts)[counts > 0]
    out = np.empty((len(starts), len(_HASHES)), np.uint32)
    for i, factor in enumerate(_HASHES if len(starts) else ()):
        out[:, i] = np.minimum.reduceat(((shingles * factor) >> np.uint64(32)).astype(np.uint32), starts)
    return out


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """A bucket for each text and band."""
    parts = signatures.reshape(len(signatures), BANDS, BAND_ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), parts.shape[:2]).copy()
    for i in range(BAND_ROWS):
        keys = _mixed(keys * _BASE + parts[:, :, i])
    return keys.view(np.int64)


def least_matches(threshold: float = SIMILARITY, tolerance: float = TOLERANCE) -> dict[int, int]:
    """For 16, 32, ... compared values, the fewest matches that keep a pair.

    With a uniform prior, m matches among n leave a similarity of at least t with probability P(Binomial(n + 1, t) <= m).
    """
    least = {}
    for n in range(STEP, len(_HASHES) + 1, STEP):
        total, m = 0.0, -1
        while total < tolerance:
            m += 1
            total += math.comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        least[n] = m
    return least


def linked_pairs(texts: list[str], side: np.ndarray | None = None,
                 threshold: float = SIMILARITY) -> Iterator[tuple[int, np.ndarray]]:
    """For each text, the later ones that it is linked to; if sides are given, only those of another side."""
    shingles, counts = shingle_hashes(texts)
    signatures = np.zeros((len(texts), len(_HASHES)), np.uint32)
    signatures[counts > 0] = minhashes(shingles, counts)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    _, shingles = np.unique(shingles, return_inverse=True)
    sets = [np.unique(shingles[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    sizes = np.array([len(x) for x in sets])
    has = np.zeros(int(shingles.max()) + 1 if len(shingles) else 1, np.int32)
    keep = least_matches(threshold)
    for i in np.flatnonzero(counts > 0).tolist():
        later = np.arange(i + 1, len(texts))
        later = later[counts[later] > 0]
        if side is not None:
            later = later[side[later] != side[i]]
        matches = np.zeros(len(later), np.int64)
        for n, least in keep.items():
            matches += (signatures[later, n - STEP:n] == signatures[i, n - STEP:n]).sum(1)
            later, matches = later[matches >= least], matches[matches >= least]
        if len(later):
            has[sets[i]] = 1
            starts = np.cumsum(sizes[later]) - sizes[later]
            common = np.add.reduceat(has[np.concatenate([sets[j] for j in later])], starts)
            has[sets[i]] = 0
            later = later[common >= threshold * (sizes[i] + sizes[later] - common) - 1e-9]
        yield i, later


def connected(members: DataFrame) -> DataFrame:
    """(id, component) from (id, key): ids that share a key are connected; a component is named by its smallest id.

    Smallest labels travel through keys, and each round also jumps to the label's own label, so long chains end soon.
    """
    members = stored(members.distinct(), "members")
    labels = members.select("id", F.col("id").alias("component")).distinct()
    while True:
        lowest = members.join(labels, "id").groupBy("key").agg(F.min("component").alias("component"))
        found = stored(members.join(lowest, "key").groupBy("id").agg(F.min("component").alias("component")), "labels")
        further = found.select(F.col("id").alias("component"), F.col("component").alias("further"))
        jumped = stored(found.join(further, "component").select("id", F.col("further").alias("component")), "labels")
        before = labels.withColumnRenamed("component", "before")
        if jumped.join(before, "id").where(F.col("component") != F.col("before")).isEmpty():
            return jumped
        labels = jumped


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    threshold: float = SIMILARITY, block_texts: int = BLOCK_TEXTS) -> DataFrame:
    """(id, class_id, copy_of, n_copies, n_links), one row per id of ``docs``.

    ``class_id`` is the smallest id among all documents connected by links or equal texts, ``copy_of`` the smallest id
    with the same text, ``n_copies`` how many documents have it and ``n_links`` the number of different texts that are
    linked to it.  A null text counts as empty; texts without words are linked to nothing but their copies.  Rows
    without an id are left out, and an id that occurs twice is taken with one of its texts.  Other columns are not
    read.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), text.alias("text")).where("id is not null")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 128):
                part = batch.slice(at, 128)
                texts = part.column(1).to_pylist()
                shingles, counts = shingle_hashes(texts)
                keys = iter(band_keys(minhashes(shingles, counts)))
                same = [hashlib.blake2b(t.encode("utf-8", "replace"), digest_size=16).digest() for t in texts]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(same, pa.binary()), pa.array([len(t) for t in texts], pa.int64()),
                     pa.array([next(keys) if n else [] for n in counts], pa.list_(pa.int64()))],
                    names=["id", "same", "chars", "keys"])

    described = stored(rows.mapInArrow(describe, "id bigint, same binary, chars bigint, keys array<bigint>"), "signatures")
    ids = described.groupBy("id").agg(F.min("same").alias("same"))
    copies = stored(ids.groupBy("same").agg(F.min("id").alias("copy_of"), F.count(F.lit(1)).alias("n_copies")), "copies")
    first = described.join(copies.select(F.col("copy_of").alias("id"), "same"), ["id", "same"]).dropDuplicates(["id"])
    buckets = first.select("id", F.explode("keys").alias("key"))
    shared = buckets.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    groups = connected(buckets.join(shared, "key"))

    sizes = groups.join(first.select("id", "chars"), "id").groupBy("component").agg(
        F.greatest(F.ceil(F.count(F.lit(1)) / block_texts), F.ceil(F.sum("chars") / BLOCK_CHARS)).cast("int").alias("blocks"))
    placed = groups.join(sizes, "component").withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = placed.withColumn("other", other).select(
        "id", "own", "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["id", "text"]).drop_duplicates("id", ignore_index=True)
        n_links, root = np.zeros(len(group), np.int64), np.arange(len(group))
        side = None if group["i"][0] == group["j"][0] else group["own"].to_numpy()  # two blocks, or one with itself
        for i, later in linked_pairs(group["text"].tolist(), side, threshold):
            n_links[i] += len(later)
            n_links[later] += 1
            roots = np.unique(root[np.append(later, i)])
            if len(roots) > 1:
                root[np.isin(root, roots)] = roots[0]
        return pd.DataFrame({"id": group["id"], "n_links": n_links, "root": group["id"].to_numpy()[root]})[n_links > 0]

    pairs = placed.join(rows, "id").groupBy("component", "i", "j")
    links = stored(pairs.applyInPandas(compare, "id bigint, n_links bigint, root bigint"), "links")
    classes = connected(links.select("id", F.col("root").alias("key")))
    counts = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    found = classes.join(counts, "id").select(F.col("id").alias("copy_of"), "component", "n_links")
    texts = copies.join(found, "copy_of", "left")
    return ids.join(texts, "same").select(
        F.col("id").alias(id_col), F.coalesce("component", "copy_of").alias("class_id"), "copy_of", "n_copies",
        F.coalesce("n_links", F.lit(0).cast("bigint")).alias("n_links"))


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to, and its number of links to other texts."""
    return near_duplicates(read_table(spark, tables, "documents"))
