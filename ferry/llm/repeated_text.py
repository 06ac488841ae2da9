"""Removal of text that an earlier document holds already, by merged suffix arrays.

A byte goes if it lies in a 50-byte string that also starts in a document with a smaller id.  To find those strings
without one suffix array over the corpus:

1. Every 50-byte window gets the smallest hash among its 16-byte strings as its key, so equal windows have equal keys,
   wherever they are.  Neighbouring windows mostly share a key; such a run is the unit that is shuffled, as a few numbers.
   Where a short string recurs, one key can go on for long, so runs are cut at the length that their hash covers.
2. Runs meet by key.  Runs equal in every byte need no comparison, only the first document that has them; of different
   runs with a common key, one copy each is compared as text, if more than the string behind the key may be common.
3. That text is cut into shards.  Each shard's suffixes are sorted once, which gives its Burrows-Wheeler transform, and
   the transforms are merged by refining their interleaving: every round sorts it by two more characters, and where
   neighbours differ, a common prefix ends.  After 25 rounds, what is still together are the repeated 50-byte strings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.batches import slices
from ferry.llm.stored import stored
from ferry.sources.tables import read_table

REPEATED_BYTES = 50
_PART = 16  # bytes of the strings whose hashes give a window's key
_RUN = 6 * _PART - REPEATED_BYTES + 1  # most windows of a run: the six strings that are hashed then cover its bytes
BUSY_KEY = 20_000  # different runs of one key that are compared in one task
_JUDGED = "key bigint, id bigint, start int, windows int, repeated boolean"
_SHARD, _MERGED = 1 << 16, 1 << 18
_SLICE_BYTES = 1 << 18
_RNG = np.random.default_rng(50)
_BYTE = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64)
_FACTORS = _RNG.integers(1, 1 << 63, 8, dtype=np.uint64) | np.uint64(1)
_NONE = np.iinfo(np.int64).max


def _part_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the 16 bytes that start at each place."""
    part, width = _BYTE[data], 1
    for factor in _FACTORS[:4]:
        part = part[:-width] * factor + part[width:]
        part ^= part >> np.uint64(29)
        width *= 2
    return part


def window_runs(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one key, in documents that lie one after another in ``data``.

    Returns (key, hash of the run's bytes, document, first byte in the document, number of windows).
    """
    if len(data) < REPEATED_BYTES:
        return (np.zeros(0, np.int64),) * 5
    part = _part_hashes(data)
    key, width, parts = part, 1, REPEATED_BYTES - _PART + 1
    while width < parts:
        step = min(width, parts - width)
        key = np.minimum(key[:-step], key[step:])
        width += step
    doc = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))[:len(key)]
    inside = np.arange(len(key)) + REPEATED_BYTES <= ends[doc]
    change = np.append(True, (key[1:] != key[:-1]) | (doc[1:] != doc[:-1]) | (inside[1:] != inside[:-1]))
    first = np.flatnonzero(change)
    stop = np.append(first[1:], len(key))
    first, stop = first[inside[first]], stop[inside[first]]
    parts = -(-(stop - first) // _RUN)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    first, stop = np.repeat(first, parts) + nth * _RUN, np.repeat(stop, parts)
    stop = np.minimum(first + _RUN, stop)
    last = stop + REPEATED_BYTES - 1
    text = (stop - first).astype(np.uint64)
    for factor, at in zip(_FACTORS, (first, first + 16, first + 32, last - 48, last - 32, last - 16)):
        text = (text ^ (text >> np.uint64(31))) * factor + part[at]
    starts = np.concatenate([[0], ends[:-1]])
    return key[first].view(np.int64), text.view(np.int64), doc[first], first - starts[doc[first]], stop - first


def _find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, 1, _SLICE_BYTES):
            texts = [x or b"" for x in part.column(1).to_pylist()]
            data, ends = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(x) for x in texts])
            key, text, doc, start, windows = window_runs(data, ends)
            ids = part.column(0).to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key), pa.array(text), pa.array(ids[doc].astype(np.int64)), pa.array(start.astype(np.int32)),
                 pa.array(windows.astype(np.int32))], names=["key", "text", "id", "start", "windows"])


def _judge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From runs sorted by key, text and id: those that an earlier document has (``repeated``), and the first copies of
    those whose key has other texts too.  Only the first text of a key waits for a second one."""
    last_key = last_text = first_id = None
    texts, waiting = 0, None
    for batch in batches:
        if not len(batch):
            continue
        key, text, ids, start, windows = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        new_key = np.append(key[0] != last_key, key[1:] != key[:-1])
        new_text = new_key | np.append(text[0] != last_text, text[1:] != text[:-1])
        at = np.maximum.accumulate(np.where(new_text, np.arange(len(key)), -1))
        first = np.where(at < 0, first_id if first_id is not None else 0, ids[at])
        repeated = ids > first
        group = np.cumsum(new_key)  # 0: goes on from the last batch
        number = np.bincount(group[new_text], minlength=group[-1] + 1)
        number[0] += texts
        several = number > 1
        rows = np.stack([key, ids, start, windows])
        chosen = repeated | several[group]
        yield _runs(rows[:, chosen], repeated[chosen])
        if waiting is not None and several[0]:
            yield _runs(waiting, np.zeros(waiting.shape[1], bool))
        if several[-1]:
            waiting = None
        else:
            own = rows[:, ~repeated & (group == group[-1])]
            waiting = np.concatenate([waiting, own], 1) if group[-1] == 0 and waiting is not None else own
        last_key, last_text, first_id, texts = key[-1], text[-1], first[-1], number[-1]


def _runs(rows: np.ndarray, repeated: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(rows[0]), pa.array(rows[1]), pa.array(rows[2].astype(np.int32)), pa.array(rows[3].astype(np.int32)),
         pa.array(repeated)], names=["key", "id", "start", "windows", "repeated"])


def shard_transform(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A shard's suffixes, sorted by their first 50 bytes, and the two bytes before each of them (read in a circle)."""
    pair = text.astype(np.uint16) << 8 | np.roll(text, -1)
    order = np.arange(len(text), dtype=np.int32)
    for ahead in range(REPEATED_BYTES - 2, -1, -2):
        order = order[np.argsort(np.roll(pair, -ahead)[order], kind="stable")]
    return order, np.roll(pair, 2)[order]


def merge_transforms(transforms: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For the suffixes of all shards in common order: the shard of each, and the repeated string that it begins with.

    The interleaving starts as one shard after another.  A round reads the transforms in its order and sorts the suffixes
    two bytes longer by them, stably, so what was in order stays so.
    """
    before = np.concatenate(transforms)
    shard = np.repeat(np.arange(len(transforms), dtype=np.uint8 if len(transforms) < 256 else np.uint16),
                      [len(x) for x in transforms])
    string = np.zeros(len(before), np.int32)
    for _ in range(REPEATED_BYTES // 2):
        pair = np.empty_like(before)
        pair[np.argsort(shard, kind="stable")] = before
        source = np.argsort(pair, kind="stable")
        shard, pair, string = shard[source], pair[source], string[source]
        differs = (pair[1:] != pair[:-1]) | (string[1:] != string[:-1])
        string = np.zeros(len(before), np.int32)
        np.cumsum(differs, out=string[1:])
    return shard, string


def repeated_windows(pieces: list[bytes], ids: np.ndarray) -> np.ndarray:
    """For every byte of ``pieces``, whether a 50-byte string starts there that a piece with a smaller id has as well."""
    text = np.frombuffer(b"".join(pieces), np.uint8)
    sizes = np.array([len(x) for x in pieces])
    ends = np.cumsum(sizes)
    size = max(_SHARD, -(-len(text) // 60_000))
    cuts = np.unique(np.append(ends[np.searchsorted(ends, np.arange(size, len(text), size))], len(text)))  # between pieces
    starts = np.append(0, cuts[:-1])
    shards = [shard_transform(text[a:b]) for a, b in zip(starts, cuts)]
    shard, string = merge_transforms([before for _, before in shards])
    place = np.empty(len(text), np.int32)
    place[np.argsort(shard, kind="stable")] = np.concatenate([order + np.int32(at) for (order, _), at in zip(shards, starts)])
    # What runs over the end of its piece is no string of a document.
    whole = place + REPEATED_BYTES <= np.repeat(ends, sizes)[place]
    owner = np.where(whole, np.repeat(ids, sizes)[place], _NONE)
    first = np.minimum.reduceat(owner, np.flatnonzero(np.diff(string, prepend=-1)))
    found = np.zeros(len(text), bool)
    found[place] = whole & (owner > first[string])
    return found


def may_share_windows(keys: np.ndarray, pieces: list[bytes]) -> np.ndarray:
    """Which pieces can have a 50-byte string in common with another one of their key.

    Such a string holds the 16 bytes whose hash is the key and, before or after them, 17 more.  Most pieces that share a
    key share no more than that, and these need no sorting.
    """
    side = (REPEATED_BYTES - _PART) // 2
    data = np.frombuffer(b"".join(pieces), np.uint8)
    sizes = np.array([len(x) for x in pieces])
    ends, piece = np.cumsum(sizes), np.repeat(np.arange(len(pieces)), sizes)
    part = _part_hashes(data)
    at = np.flatnonzero(part.view(np.int64) == keys[piece[:len(part)]])
    owner = piece[at]
    found = []
    for start, extra, factor in ((at - side, at - 1, _FACTORS[5]), (at + _PART, at + _PART + side - 1, _FACTORS[6])):
        inside = (start >= (ends - sizes)[owner]) & (start + side <= ends[owner])
        text = part[start[inside]] * factor + _BYTE[data[extra[inside]]]
        found.append((owner[inside], (text ^ (text >> np.uint64(31))) * factor + keys[owner[inside]].view(np.uint64)))
    owner, text = (np.concatenate(x) for x in zip(*found))
    _, which, times = np.unique(text, return_inverse=True, return_counts=True)
    shared = np.zeros(len(pieces), bool)
    shared[owner[times[which] > 1]] = True
    return shared


def _compare_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From pieces sorted by key: the runs of windows that an earlier document has.  Keys are compared many at a time."""
    held: list[tuple] = []
    size, last = 0, None

    def compare() -> pa.RecordBatch:
        keys, ids, starts, pieces = zip(*held)
        shared = may_share_windows(np.array(keys), pieces)
        ids, starts, pieces = np.array(ids)[shared], np.array(starts)[shared], list(compress(pieces, shared))
        if not pieces:
            return pa.RecordBatch.from_arrays([pa.array([], pa.int64()), pa.array([], pa.int32()), pa.array([], pa.int32())],
                                              names=["id", "start", "windows"])
        found = repeated_windows(pieces, ids)
        sizes = np.array([len(x) for x in pieces])
        piece = np.repeat(np.arange(len(pieces)), sizes)
        breaks = np.append(True, piece[1:] != piece[:-1])
        first = np.flatnonzero(found & (breaks | ~np.append(False, found[:-1])))
        stop = np.flatnonzero(found & np.append(breaks[1:] | ~found[1:], True)) + 1
        at = first - (np.cumsum(sizes) - sizes)[piece[first]] + starts[piece[first]]
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[piece[first]]), pa.array(at.astype(np.int32)), pa.array((stop - first).astype(np.int32))],
            names=["id", "start", "windows"])

    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if size >= _MERGED and row[0] != last:
                yield compare()
                held, size = [], 0
            held.append(row)
            size, last = size + len(row[3]), row[0]
    if held:
        yield compare()


def _to_characters(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Removed spans as alternating starts and ends, drawn in so that every UTF-8 character stays or goes as a whole."""
    leads = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    starts = leads[np.searchsorted(leads, edges[::2])]
    ends = leads[np.searchsorted(leads, edges[1::2], "right") - 1]
    return np.stack([starts, ends], 1)[starts < ends].ravel()


def _cut(whole_characters: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1, _SLICE_BYTES):
                kept, spans = [], []
                for text, runs in zip(part.column(1).to_pylist(), part.column(2).to_pylist()):
                    data = np.frombuffer(text or b"", np.uint8)
                    depth = np.zeros(len(data) + 1, np.int64)
                    if runs:
                        start, windows = np.array([(r["start"], r["windows"]) for r in runs]).T
                        np.add.at(depth, start, 1)
                        np.add.at(depth, start + windows + REPEATED_BYTES - 1, -1)
                    edges = np.flatnonzero(np.diff(np.cumsum(depth) > 0, prepend=False))
                    if whole_characters:
                        edges = _to_characters(data, edges)
                    bounds = [0, *edges.tolist(), len(data)]
                    kept.append(b"".join(data[a:b].tobytes() for a, b in zip(bounds[::2], bounds[1::2])))
                    spans.append([{"start": a, "end": b} for a, b in zip(bounds[1:-1:2], bounds[2:-1:2])])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(kept, pa.binary()), pa.array(spans, kind)],
                                                 names=["id", "kept", "removed"])
    return cut


def _pieces(known: DataFrame, runs: DataFrame) -> DataFrame:
    """(key, id, start, piece): the text of each run."""
    own = runs.groupBy("id").agg(F.collect_list(F.struct("key", "start", "windows")).alias("runs"))
    pieces = known.join(own, "id").select("id", "text", F.explode("runs").alias("run"))
    return pieces.select("run.key", "id", "run.start", F.substring(
        "text", F.col("run.start") + 1, F.col("run.windows") + REPEATED_BYTES - 1).alias("piece"))


def _windows(pieces: DataFrame) -> DataFrame:
    """Every window of the pieces as a run of its own, with its hash as the key."""
    each = pieces.select("id", "start", "piece", F.explode(F.sequence(
        F.lit(0), F.length("piece") - REPEATED_BYTES)).alias("i"))
    window = F.substring("piece", F.col("i") + 1, F.lit(REPEATED_BYTES))
    return each.select(F.xxhash64(window).alias("key"), F.xxhash64(F.lit(1), window).alias("text"), "id",
                       (F.col("start") + F.col("i")).alias("start"), F.lit(1).alias("windows"))


def _with_one_text_an_id(rows: DataFrame) -> DataFrame:
    """``rows`` of (own_id, text) with ``id``: the own id, but null for the rows that share one and have another text."""
    several = stored(rows.where("own_id is not null").groupBy("own_id").agg(F.count(F.lit(1)).alias("n"))
                     .where("n > 1").select("own_id"), "repeated-ids")
    if several.isEmpty():
        return rows.withColumn("id", F.col("own_id"))
    text = F.sha2(F.coalesce("text", F.lit(b"")), 256)
    chosen = rows.join(several, "own_id").groupBy("own_id").agg(F.min(text).alias("chosen"))
    found = rows.join(stored(chosen, "chosen-texts"), "own_id", "left")
    return found.select("own_id", "text", F.when(F.col("chosen").isNull() | (text == F.col("chosen")), F.col("own_id")).alias("id"))


def remove_repeated_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         whole_characters: bool = False, busy_key: int = BUSY_KEY) -> DataFrame:
    """(id, kept, removed), one row per row of ``docs``: the UTF-8 bytes that stay, and the (start, end) spans that go.

    A key with more than ``busy_key`` different runs (a passage that very many documents quote) would be too much for one
    task.  Its windows are told apart one by one, by their hashes, which spreads them and gives the same result.  With
    ``whole_characters``, a character of several bytes stays unless all of it is repeated, so ``kept`` is a text.
    A null text counts as empty and has nothing to remove.  Repeated rows don't remove each other's text.  A row without an
    id keeps all of its own and removes nothing elsewhere; so do all texts of an id but one, if it has several.  Other
    columns are not read.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("own_id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    rows = _with_one_text_an_id(rows)
    known = rows.where("id is not null").select("id", "text")
    runs = known.mapInArrow(_find_runs, "key bigint, text bigint, id bigint, start int, windows int")
    runs = runs.repartition("key").sortWithinPartitions("key", "text", "id")
    runs = stored(runs.mapInArrow(_judge_runs, _JUDGED), "runs")

    open_runs = runs.where("not repeated")
    busy = open_runs.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > busy_key).select("key")
    busy = stored(busy, "busy-keys")
    split = not busy.isEmpty()
    pieces = _pieces(known, open_runs.join(busy, "key", "left_anti") if split else open_runs)
    pieces = pieces.repartition("key").sortWithinPartitions("key")
    compared = stored(pieces.mapInArrow(_compare_runs, "id bigint, start int, windows int"), "compared")

    gone = runs.where("repeated").select("id", "start", "windows").unionByName(compared)
    if split:
        windows = _windows(_pieces(known, open_runs.join(busy, "key", "left_semi")))
        windows = windows.repartition("key").sortWithinPartitions("key", "text", "id").mapInArrow(_judge_runs, _JUDGED)
        gone = gone.unionByName(stored(windows.where("repeated").select("id", "start", "windows"), "windows"))
    gone = gone.groupBy("id").agg(F.collect_list(F.struct("start", "windows")).alias("runs"))
    cut = rows.join(gone, "id", "left").select("own_id", "text", "runs")
    cut = cut.mapInArrow(_cut(whole_characters), "id bigint, kept binary, removed array<struct<start:bigint,end:bigint>>")
    return cut.withColumnRenamed("id", id_col)


def first_occurrence_text(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document an earlier one holds already, and a digest of the rest."""
    found = remove_repeated_text(read_table(spark, tables, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, x: n + x["end"] - x["start"])
    return found.select("doc_id", (F.length("kept") + removed).cast("bigint").alias("n_bytes"), removed.alias("n_removed"),
                        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
