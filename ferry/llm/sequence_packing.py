"""Packing tokenized documents into training sequences of a fixed length.

Only piece lengths matter for packing, and there are at most ``capacity`` different ones, so the whole corpus is
planned on its length histogram: the plan's size depends on the sequence length, never on the number of documents.

1. ``tokenize_pieces`` encodes each text, appends the end-of-text id and cuts what exceeds a sequence.
2. ``plan_sequences`` packs the histogram.  Martello-Toth dominance comes first: a piece with a partner that fills
   the sequence exactly, or whose largest fitting partner leaves no room for any other choice, is at least as good
   with that partner as in any other packing, so such sequences are fixed for good.  What remains is packed best-fit,
   longest first, placing all pieces of one length at once.
3. ``assign_sequences`` numbers the pieces of each length (in hashed chunks, so a very common length is split over
   many tasks) and looks up the place that the plan holds for that number.
"""

from __future__ import annotations

import bisect
import functools
import os
import re
import string
import zlib
from collections import defaultdict
from collections.abc import Iterator
from unicodedata import is_normalized, normalize

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ferry.llm.stored import stored
from ferry.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_OF_TEXT = 1
WORD_TOKENIZER = "word_bpe_49k.json"
CHUNK_PIECES = 100_000
_CACHED_WORDS, _CACHED_CHARS = 1_000_000, 48
_MARKS = string.punctuation.replace("'", "")
_SPACE = re.compile("[ \n\t]+")


def _lower(text: str) -> str:
    """``text`` in lower case, so that fewer words differ, unless that might change its ids.

    The tokenizer composes characters and then lower-cases each by itself, so marks must have nothing to join before or
    after, a Greek capital sigma gets no final form, and a special token in capitals is none.
    """
    lower = text.lower()
    same = is_normalized("NFC", text) and is_normalized("NFC", lower) and "\u03a3" not in text and "<|" not in text
    return lower if same else text


class WordEncoder:
    """Token ids of whole texts, as little-endian 32-bit integers.

    The tokenizer drops white space and never merges across it, so a text's ids are those of its words one after
    another; each distinct word is encoded once and remembered, up to a fixed number of words.  New words are
    encoded many to a text, with a NUL word between them, which is far quicker than one text for each.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {"": b""}
        (self.nul,) = self.tokenizer.encode("\0", add_special_tokens=False).ids

    def _encode(self, words: list[str]) -> list[bytes]:
        plain = [word for word in words if "\0" not in word]
        texts = [" \0 ".join([*plain[at:at + 100], ""]) for at in range(0, len(plain), 100)]
        found = {}
        for at, text in zip(range(0, len(plain), 100), self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(text.ids, "<u4")
            start = 0
            for word, end in zip(plain[at:at + 100], np.flatnonzero(ids == self.nul).tolist()):
                found[word] = ids[start:end].tobytes()
                start = end + 1
        for word in set(words).difference(found):
            found[word] = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        return [found[word] for word in words]

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [_SPACE.split(_lower(text)) for text in texts]
        if len(self.known) > _CACHED_WORDS:
            self.known = {"": b""}
        new = list({word for words in split for word in words}.difference(self.known))
        # Letters and the marks after them are separate tokens: "word," is "word" and ",".
        parts = {word: (core, word[len(core):]) for word in new
                 if (core := word.rstrip(_MARKS)) != word and normalize("NFC", core).lower().isalpha()}
        whole = list({x for word in new for x in parts.get(word, (word,))}.difference(self.known))
        self.known.update(zip(whole, self._encode(whole)))
        self.known.update((word, self.known[core] + self.known[marks]) for word, (core, marks) in parts.items())
        new += whole
        ids = [b"".join(map(self.known.__getitem__, words)) for words in split]
        for word in new:
            if len(word) > _CACHED_CHARS:
                self.known.pop(word, None)
        return ids


def tokenize_pieces(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                    capacity: int = SEQUENCE_TOKENS, end_id: int = END_OF_TEXT, with_ids: bool = True) -> DataFrame:
    """(id, piece, start, length, ids_crc32[, ids]): each text's ids and the end id, cut every ``capacity`` tokens.

    A null or empty text gives one piece that holds the end id alone.  The checksum covers the piece's ids as
    little-endian unsigned 32-bit integers; ``with_ids`` adds the ids themselves in that form.
    """
    names = ["id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                rows = []
                for key, ids in zip(part.column(0).to_pylist(),
                                    encoder.encode([x or "" for x in part.column(1).to_pylist()])):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[start:start + 4 * capacity]
                        rows.append((key, piece, start // 4, len(own) // 4, zlib.crc32(own), own))
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)][:len(names)],
                                                 names=names)

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = "id bigint, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids binary" * with_ids
    return rows.mapInArrow(cut, schema).withColumnRenamed("id", id_col)


@functools.lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this Python process, so that later tasks find the words of earlier ones."""
    return WordEncoder(path)


class _Bins:
    """A run of equal sequences: how many, the room left in each, and their content as (length, number) pairs."""

    __slots__ = ("count", "room", "content")

    def __init__(self, count: int, room: int, content: tuple):
        self.count, self.room, self.content = count, room, content


def reduce_by_dominance(counts: dict[int, int], capacity: int) -> list[_Bins]:
    """Fix the sequences that dominate every alternative and take their pieces out of ``counts``.

    For a piece of length ``a`` with ``room = capacity - a``, let ``b`` be the longest piece that still fits.  Any
    set that could share a sequence with ``a`` can trade places with ``b`` when its total is at most ``b``; that
    holds if ``b == room``, or if not even the two shortest pieces fit together in ``room``.
    """
    fixed = []
    lengths = sorted(counts)

    def take(length: int, n: int) -> None:
        counts[length] -= n
        if not counts[length]:
            del counts[length]
            lengths.remove(length)

    for a in sorted(counts, reverse=True):
        while counts.get(a):
            room = capacity - a
            at = bisect.bisect_right(lengths, room) - 1
            if at < 0:  # nothing fits beside it
                fixed.append(_Bins(counts[a], room, ((a, 1),)))
                take(a, counts[a])
                continue
            b = lengths[at]
            if b == a and counts[a] == 1:
                b = lengths[at - 1] if at else None
            shortest = lengths[0] * 2 if counts[lengths[0]] > 1 else sum(lengths[:2]) if len(lengths) > 1 else capacity + 1
            if b is None or (b != room and shortest <= room):
                break
            n = counts[a] // 2 if a == b else min(counts[a], counts[b])
            fixed.append(_Bins(n, room - b, ((a, 2),) if a == b else ((a, 1), (b, 1))))
            take(a, 2 * n if a == b else n)
            if a != b:
                take(b, n)
    return fixed


def pack_best_fit(counts: dict[int, int], capacity: int) -> list[_Bins]:
    """Best-fit, longest first, all pieces of one length at a time: each goes where the least room is left."""
    open_bins: dict[int, list[_Bins]] = defaultdict(list)
    rooms: list[int] = []

    def put(bins: _Bins) -> None:
        if not open_bins[bins.room]:
            bisect.insort(rooms, bins.room)
        open_bins[bins.room].append(bins)

    for length in sorted(counts, reverse=True):
        left, changed = counts[length], []
        while left:
            at = bisect.bisect_left(rooms, length)
            if at == len(rooms):
                each = capacity // length
                full, rest = divmod(left, each)
                changed += [_Bins(n, capacity - k * length, ((length, k),)) for n, k in ((full, each), (1, rest)) if n * k]
                break
            room = rooms[at]
            bins = open_bins[room].pop()
            if not open_bins[room]:
                del rooms[at]
            each = room // length
            full, rest = divmod(left, each)
            for n, k in ((min(full, bins.count), each), (1, rest if full < bins.count else 0)):
                if n * k:
                    changed.append(_Bins(n, room - k * length, (*bins.content, (length, k))))
                    bins.count -= n
                    left -= n * k
            if bins.count:
                put(bins)
        for bins in changed:
            put(bins)
    return [bins for same in open_bins.values() for bins in same]


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> dict[str, np.ndarray]:
    """Places for ``counts[length]`` pieces of each length, as runs sorted by (length, first).

    Pieces ``first``, ``first + 1``, ... of a length fill sequences ``sequence``, ``sequence + 1``, ... with ``each``
    pieces per sequence, side by side from ``offset``.
    """
    if any(not 0 < length <= capacity for length in counts):
        raise ValueError(f"piece lengths must be between 1 and {capacity}")
    rest = {length: n for length, n in counts.items() if n}
    plan = reduce_by_dominance(rest, capacity)
    plan += pack_best_fit(rest, capacity)
    runs, used, sequence = [], defaultdict(int), 0
    for bins in plan:
        offset = 0
        for length, each in bins.content:
            runs.append((length, used[length], each, sequence, offset))
            used[length] += bins.count * each
            offset += length * each
        sequence += bins.count
    columns = np.array(sorted(runs), np.int64).reshape(-1, 5).T
    return dict(zip(("length", "first", "each", "sequence", "offset"), columns))


def assign_sequences(pieces: DataFrame, order: list[str], capacity: int = SEQUENCE_TOKENS,
                     chunk: int = CHUNK_PIECES) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, packed by their ``length`` into as few sequences as found.

    ``order`` names columns that tell pieces apart (integers); equal rows are interchangeable.  Pieces are counted
    twice, so ``pieces`` should be a stored table.
    """
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = plan_sequences(counts, capacity)
    # A length's pieces are spread over chunks of bounded expected size, each numbered in a window of its own.
    chunks = max(1, -(-max(counts.values(), default=0) // chunk))
    keyed = pieces.withColumn("_chunk", F.pmod(F.xxhash64(*order), F.lit(chunks)))
    sizes = keyed.groupBy("length", "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("length").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("length", "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    within = Window.partitionBy("length", "_chunk").orderBy(*order)
    numbered = (keyed.withColumn("_at", F.row_number().over(within) - 1).join(bases, ["length", "_chunk"])
                .withColumn("_at", F.col("_at") + F.col("_base")).drop("_chunk", "_base"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = plan["length"] << 44 | plan["first"]
        for batch in batches:
            at = batch.schema.names.index("_at")
            nth = batch.column(at).to_numpy(zero_copy_only=False)
            length = batch.column(batch.schema.names.index("length")).to_numpy(zero_copy_only=False)
            run = np.searchsorted(key, length << 44 | nth, "right") - 1
            nth = nth - plan["first"][run]
            each = plan["each"][run]
            columns = [c for i, c in enumerate(batch.columns) if i != at]
            names = [n for i, n in enumerate(batch.schema.names) if i != at]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(plan["sequence"][run] + nth // each),
                 pa.array(plan["offset"][run] + nth % each * length)], names=[*names, "sequence_id", "offset"])

    schema = numbered.drop("_at").schema.add("sequence_id", "long").add("offset", "long")
    return numbered.mapInArrow(place, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = SEQUENCE_TOKENS, end_id: int = END_OF_TEXT, with_ids: bool = True) -> DataFrame:
    """Every document's pieces with their place: ``sequence_id`` and ``offset`` within it, gapless from 0.

    An empty table gives no rows; repeated rows are packed as often as they occur; other columns are not read.
    """
    pieces = stored(tokenize_pieces(docs, tokenizer_path, id_col, text_col, capacity, end_id, with_ids), "pieces")
    return assign_sequences(pieces, [id_col, "piece"], capacity)


def packed_training_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document's tokens go in training sequences of 4,096 tokens."""
    packed = pack_documents(read_table(spark, tables, "documents"),
                            os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER), with_ids=False)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
