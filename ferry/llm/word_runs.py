"""Periodic runs of words: stretches in which the same words come round again and again.

For each power of two ``p``, every factor of ``p`` words gets a number, equal for equal factors: a dictionary of basic
factors, each level made from pairs of the one before.  If a run repeats after ``q`` words, ``p <= q < 2p``, its factors
recur after ``q``, within twice their length.  Occurrences that overlap by half or more stand in an arithmetic progression
whose step is the factor's own period, so the distances between two progressions form one too, and each of those proposes
a period for a whole stretch at once.  Stretches that meet are joined, which extends each proposal as far as it goes; runs
found with several periods keep the smallest.

A factor that is unique in its text can't recur, nor can longer ones that hold it, so ordinary prose leaves few factors
after the first levels.  Texts are handled many at a time in one array.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.llm.batches import slices

SHORTEST_RUN = 12  # words


def _recurring(keys: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number, place) of the keys that occur more than once, by number and then place; equal keys share a number."""
    order = np.argsort(keys, kind="stable")
    keys, at = keys[order], at[order]
    new = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    sizes = np.diff(new, append=len(keys))
    number = np.repeat(np.arange(len(new)), sizes)
    keep = np.repeat(sizes > 1, sizes)
    return number[keep], at[keep]


def _proposals(number: np.ndarray, at: np.ndarray, p: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(period, start, end): every word from ``start`` to ``end`` comes again after ``period`` words, ``p <= period < 2p``."""
    step = np.diff(at, prepend=0)
    begins = np.r_[True, (number[1:] != number[:-1]) | (2 * step[1:] > p)]  # progressions of one factor
    begin = np.flatnonzero(begins)
    size = np.diff(begin, append=len(at))
    first, last, factor = at[begin], at[begin + size - 1], number[begin]
    own = np.where(size > 1, (last - first) // np.maximum(size - 1, 1), 0)
    found = []
    for ahead in (1, 2, 3):  # progressions of a factor lie more than half its length apart
        a, b = np.arange(len(begin) - ahead), np.arange(ahead, len(begin))
        near = (factor[a] == factor[b]) & (first[b] - last[a] < 2 * p)
        a, b = a[near], b[near]
        distance, by = first[b] - last[a], np.maximum(np.maximum(own[a], own[b]), 1)
        low = np.maximum(0, -(-(p - distance) // by))
        high = np.minimum(size[a] + size[b] - 2, (2 * p - 1 - distance) // by)
        count = np.maximum(high - low + 1, 0)
        pair = np.repeat(np.arange(len(a)), count)
        nth = low[pair] + np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count)
        a, b, by = a[pair], b[pair], by[pair]
        # The period joins member last - i of the one to member first + nth - i of the other, for each i there is.
        start = last[a] - np.minimum(nth, size[a] - 1) * by
        end = last[a] - np.maximum(nth - size[b] + 1, 0) * by + p
        found.append((distance[pair] + nth * by, start, end))
    return tuple(map(np.concatenate, zip(*found)))


def find_runs(words: np.ndarray, shortest: int = SHORTEST_RUN) -> np.ndarray:
    """(start, length, period) of every run in an array of word numbers, by start and then period.

    A run has a smallest period of at most half its length, is at least ``shortest`` words long, and ends where the next
    word on either side would break the period.
    """
    runs = [np.zeros((0, 3), np.int64)]
    number, at = _recurring(words, np.arange(len(words)))
    p = 1
    while len(at):
        period, start, end = _proposals(number, at, p)
        order = np.lexsort((start, period))
        period, start, end = period[order], start[order], end[order]
        if len(period):
            # Within a period, a stretch goes on while the next one starts at or before the furthest end so far.
            shift = np.cumsum(np.diff(period, prepend=period[0]) > 0) * (2 * len(words) + 1)
            reach = np.maximum.accumulate(end + shift)
            begin = np.flatnonzero(np.r_[True, start[1:] + shift[1:] > reach[:-1]])
            start, period = start[begin], period[begin]
            length = (reach - shift)[np.r_[begin[1:], len(reach)] - 1] - start
            whole = (length >= period) & (length + period >= shortest)
            runs.append(np.stack((start, length + period, period), 1)[whole])
        level = np.full(len(words) + p, -1)
        level[at] = number
        at = at[level[at + p] >= 0]
        number, at = _recurring(level[at] * (len(words) + 1) + level[at + p], at)
        p *= 2
    found = np.concatenate(runs)
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    same = np.zeros(len(found), bool)
    same[1:] = (found[1:, :2] == found[:-1, :2]).all(1)  # a multiple of the smallest period
    found = found[~same]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _runs_and_rest(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Runs of all texts with word numbers of their own text, the number of runs of each, and the texts without repeats."""
    split = [(text or "").encode("utf-8", "surrogatepass").split() for text in texts]  # at ASCII white space
    sizes = np.fromiter(map(len, split), np.int64, len(split))
    begin = np.cumsum(sizes) - sizes
    words = np.array([word for own in split for word in own], object)
    text = np.repeat(np.arange(len(split)), sizes)
    kinds, distinct = pd.factorize(words) if len(words) else (np.zeros(0, np.int64), ())
    runs = find_runs(text * (len(distinct) + 1) + kinds)
    repeated = np.zeros(len(words) + 1, np.int64)
    np.add.at(repeated, runs[:, 0] + runs[:, 2], 1)
    np.add.at(repeated, runs[:, 0] + runs[:, 1], -1)
    keep = np.cumsum(repeated)[:-1] == 0
    rest = [b" ".join(own if kept.all() else words[at:at + len(own)][kept]).decode("utf-8", "surrogatepass")
            for own, at, kept in zip(split, begin.tolist(), np.split(keep, begin[1:]))]
    owner = text[runs[:, 0]]
    runs[:, 0] -= begin[owner]
    return runs, np.bincount(owner, minlength=len(split)), rest


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, runs, collapsed), one row per row of ``docs``.

    ``runs`` holds (start, length, period) in words, by start and then period; ``collapsed`` is the text with only the
    first round of each run, its words joined by single spaces.  Words are what ASCII white space separates.  A null or
    empty text has no runs and an empty rest.  Repeated rows give repeated results; other columns are not read.
    """
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                runs, counts, rest = _runs_and_rest(part.column(1).to_pylist())
                items = pa.StructArray.from_arrays([pa.array(column) for column in runs.T], fields=list(run))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(np.r_[0, np.cumsum(counts)].astype(np.int32), items),
                     pa.array(rest, pa.string())], names=["id", "runs", "collapsed"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    found = rows.mapInArrow(
        search, "id bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
    return found.withColumnRenamed("id", id_col)


def run_digests(docs: DataFrame) -> DataFrame:
    """How many runs each document has, its longest one, and digests of all runs and of the text without repeats."""
    longest = F.array_max(F.transform("runs", lambda x: F.struct(
        x["length"], (-x["start"]).alias("before"), (-x["period"]).alias("finer"))))
    line = lambda x: F.concat(F.concat_ws(",", x["start"], x["length"], x["period"]), F.lit("\n"))
    found = periodic_runs(docs).withColumn("longest", longest)
    length, period = F.col("longest.length"), -F.col("longest.finer")
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("longest.before")).alias("start"), length.alias("length"),
        period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
