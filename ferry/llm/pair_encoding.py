"""Byte-pair encoding of whole texts with contiguous rank arrays, and decoding.

A word is held as its parts, side by side, and the merge rank of each pair of neighbours.  The least rank is looked up
over and over; the boundary inside that pair goes, and the ranks on both sides are renewed.  Words of one length share one
array, a row each: every round takes one boundary from each row, and rows that have no merge left drop out.  A scan of so
few ranks costs less than keeping a queue; only a word of over ``SCANNED_CHARS`` characters has one.

The tokenizer file says how texts are normalised and cut into words.  It drops white space and no word crosses it, so the
ids of a text are those of its stretches between white space, and each distinct stretch is encoded once per Python
process, up to a fixed number of them.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ferry.llm.batches import slices
from ferry.sources.tables import read_table

PAIR_TOKENIZER = "word_bpe_49k.json"
SCANNED_CHARS = 64
_CACHED_STRETCHES, _CACHED_CHARS = 700_000, 48
_SPACE = re.compile("[ \n\t\r]+")
_SEPARATORS = "\x1c\x1d\x1e\x1f"  # str.split takes these for white space, the tokenizer does not
# What the tokenizer's own pattern does to lower-case ASCII text without control characters.
_ASCII_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")
_NO_MERGE = 1 << 40


class PairEncoder:
    """Encodes and decodes exactly as the tokenizers library does with a byte-level file that drops white space."""

    def __init__(self, path: str):
        self.rules = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model, probe = content["model"], "it's a1 \t\r\nb,!"
        words = [word for word, _ in self.rules.pre_tokenizer.pre_tokenize_str(probe)]
        if words != [word for stretch in probe.split() for word in _ASCII_WORDS.findall(stretch)]:
            raise ValueError("the tokenizer cuts texts into other words than this encoder knows")
        ids: dict[str, int] = model["vocab"]
        self.word_end = model["end_of_word_suffix"] or ""
        self.special = {token["content"]: token["id"] for token in content["added_tokens"]}
        self.special_text = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.tokens = {i: token for token, i in (ids | self.special).items()}
        self.size = max(self.tokens) + 1
        # Pairs of ids as one number each, in order, with the pair's rank and the id that it merges into.
        pairs = np.array([(ids[a] * self.size + ids[b], ids[a + b]) for a, b in model["merges"]], np.int64)
        self.order = np.argsort(pairs[:, 0])
        self.pairs, self.merged = pairs[self.order, 0], pairs[:, 1]
        # The id of each byte-level character, within a word and at its end.
        self.inner, self.last = np.zeros((2, 512), np.int64)
        for character in (token for token in ids if len(token) == 1):
            self.inner[ord(character)], self.last[ord(character)] = ids[character], ids[character + self.word_end]
        self.known: dict[str, bytes] = {"": b""}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.order[at], _NO_MERGE)

    def merge_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """The ids of each distinct word, given in byte-level characters."""
        by_length: dict[int, list[str]] = defaultdict(list)
        for word in words:
            by_length[len(word)].append(word)
        found = {}
        for length, same in by_length.items():
            characters = np.frombuffer("".join(same).encode("utf-32-le"), "<u4").reshape(-1, length)
            parts = self.inner[characters]
            parts[:, -1] = self.last[characters[:, -1]]
            if length > SCANNED_CHARS:
                found.update((word, self._merge_long(row.tolist())) for word, row in zip(same, parts))
            else:
                self._merge_rows(same, parts, found)
        return found

    def _merge_rows(self, words: list[str], parts: np.ndarray, found: dict[str, bytes]) -> None:
        """Merge words of one length: least rank first, leftmost among equals."""
        number = np.arange(len(words))
        ranks = self._ranks(parts[:, :-1], parts[:, 1:])
        while len(parts):
            width = parts.shape[1]
            row = np.arange(len(parts))
            at = ranks.argmin(1) if width > 1 else np.zeros(len(parts), np.int64)
            least = ranks[row, at] if width > 1 else np.full(len(parts), _NO_MERGE)
            done = least == _NO_MERGE
            ids = parts[done].astype("<u4").tobytes()
            found.update((words[i], ids[n * 4 * width:(n + 1) * 4 * width]) for n, i in enumerate(number[done].tolist()))
            parts, ranks, at, least, number = (x[~done] for x in (parts, ranks, at, least, number))
            if not len(parts):
                return
            row = np.arange(len(parts))
            parts[row, at] = self.merged[least]
            keep = np.ones(parts.shape, bool)
            keep[row, at + 1] = False
            parts, ranks = parts[keep].reshape(len(row), width - 1), ranks[keep[:, 1:]].reshape(len(row), width - 2)
            for beside in (at - 1, at):  # the pairs that the new part ends and begins
                there = (beside >= 0) & (beside < width - 2)
                i, j = row[there], beside[there]
                ranks[i, j] = self._ranks(parts[i, j], parts[i, j + 1])

    def _merge_long(self, parts: list[int]) -> bytes:
        """The same merges in the same order, with the ranks in a queue."""
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        first = self._ranks(np.array(parts[:-1]), np.array(parts[1:]))
        queue = [(rank, i, parts[i], parts[i + 1]) for i, rank in enumerate(first.tolist()) if rank < _NO_MERGE]
        heapq.heapify(queue)
        while queue:
            rank, left, a, b = heapq.heappop(queue)
            right = after[left]
            if parts[left] != a or right == len(parts) or parts[right] != b:
                continue
            parts[left], parts[right] = int(self.merged[rank]), -1
            after[left] = after[right]
            if after[left] < len(parts):
                before[after[left]] = left
            for i in (before[left], left):
                if i >= 0 and after[i] < len(parts):
                    rank = int(self._ranks(parts[i], parts[after[i]]))
                    if rank < _NO_MERGE:
                        heapq.heappush(queue, (rank, i, parts[i], parts[after[i]]))
        return np.array([part for part in parts if part >= 0], "<u4").tobytes()

    def _words(self, stretch: str) -> list[str]:
        """The words of a text without plain white space, in byte-level characters, and its special tokens."""
        if stretch.isascii() and stretch.isprintable() and "<|" not in stretch:
            return _ASCII_WORDS.findall(stretch.lower())
        words = []
        for piece in self.special_text.split(stretch) if self.special else [stretch]:
            if piece in self.special:
                words.append(piece)
            elif piece:
                normal = self.rules.normalizer.normalize_str(piece)
                words += (word for word, _ in self.rules.pre_tokenizer.pre_tokenize_str(normal))
        return words

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        split = [_SPACE.split(text) if any(x in text for x in _SEPARATORS) else text.split() for text in texts]
        if len(self.known) > _CACHED_STRETCHES:
            self.known = {"": b""}
        known = self.known
        new = {stretch: self._words(stretch) for stretch in set().union(*split).difference(known)}
        found = self.merge_words(set().union(*new.values()).difference(self.special))
        found.update((token, np.array([i], "<u4").tobytes()) for token, i in self.special.items())
        known.update((stretch, b"".join(map(found.__getitem__, words))) for stretch, words in new.items())
        ids = [b"".join(map(known.__getitem__, stretches)) for stretches in split]
        for stretch in new:
            if len(stretch) > _CACHED_CHARS:
                del known[stretch]
        return ids

    def decode(self, ids: bytes) -> str:
        """The text of ids, special tokens included: the file names no decoder, so tokens stand with spaces between."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@functools.lru_cache(maxsize=1)
def pair_encoder(path: str) -> PairEncoder:
    """The encoder of this Python process, so that later tasks find the words of earlier ones."""
    return PairEncoder(path)


def encode_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids, decoded): each whole text's token ids, as little-endian unsigned 32-bit integers, and what they decode to.

    A null or empty text has no ids and decodes to an empty text.  Repeated rows give repeated results, an empty table
    gives none, and other columns are not read.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = pair_encoder(tokenizer_path)
        for batch in batches:
            for part in slices(batch, 1):
                ids = encoder.encode([text or "" for text in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.binary()), pa.array(map(encoder.decode, ids), pa.string())],
                    names=["id", "ids", "decoded"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(encode, "id bigint, ids binary, decoded string").withColumnRenamed("id", id_col)


def pair_id_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of what they decode to."""
    encoded = encode_documents(read_table(spark, tables, "documents"),
                               os.path.join(os.environ["TOKENIZER_DIR"], PAIR_TOKENIZER))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
