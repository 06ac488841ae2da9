"""SentencePiece encoding by a prefix table, and decoding.

In a merge-based vocabulary, the encoding of any prefix of a text ends in exactly one token, and two tokens can stand
side by side only if merging their joined text gives those two again.  So one pass fills a table: an Aho-Corasick
automaton lists the pieces that end at each character, and the one that is compatible with the last token before it
is that prefix's last token.  Walking back from the end of the table gives the ids.

No piece goes on after a letter with anything but letters, so a text is encoded run by run (space marks, other marks,
then letters), and each distinct run once per Python process.
"""

from __future__ import annotations

import functools
import heapq
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
SPACE = "▁"
_MARK = rf"(?:[\d_²]|[^\w{SPACE}])"  # neither a letter nor a space mark
_RUN = re.compile(rf"{SPACE}*{_MARK}*[^\W\d_²]+|{SPACE}*{_MARK}+|{SPACE}+")
_CACHED_RUNS, _CACHED_CHARS, _CACHED_PAIRS = 300_000, 48, 200_000


class PieceEncoder:
    """Encodes exactly as the SentencePiece library does with a BPE model that keeps white space as it is."""

    def __init__(self, path: str):
        self.processor = sentencepiece.SentencePieceProcessor(model_file=path)
        p = self.processor
        special = [i for i in range(p.vocab_size()) if p.is_control(i) or p.is_unknown(i) or p.is_byte(i)]
        self.ids = {p.id_to_piece(i): i for i in set(range(p.vocab_size())).difference(special)}
        self.rank = {piece: -p.get_score(i) for piece, i in self.ids.items()}
        if any(len(_RUN.findall(piece)) > 1 for piece in self.ids):
            raise ValueError("the model has pieces that run on past a word; texts can't be encoded run by run")
        self.pieces = ahocorasick.Automaton()
        for piece in self.ids:
            if piece == SPACE or piece.lstrip(SPACE):
                self.pieces.add_word(piece, len(piece))
        self.pieces.make_automaton()
        self.characters = {piece for piece in self.ids if len(piece) == 1}
        self.compatible = functools.lru_cache(_CACHED_PAIRS)(lambda left, right: self.merge(left + right) == [left, right])
        self.known: dict[str, list[int]] = {}

    def merge(self, text: str) -> list[str]:
        """Merge neighbours, best-ranked piece first and leftmost among equals, until none joins to a piece."""
        parts: list[str | None] = list(text)
        after, before = list(range(1, len(text) + 1)), list(range(-1, len(text) - 1))
        queue: list[tuple[float, int, int, str]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right < len(parts) and (both := parts[left] + parts[right]) in self.rank:
                heapq.heappush(queue, (self.rank[both], left, right, both))

        for i in range(len(text) - 1):
            offer(i, i + 1)
        while queue:
            _, left, right, both = heapq.heappop(queue)
            if parts[left] is None or parts[right] is None or after[left] != right or parts[left] + parts[right] != both:
                continue
            parts[left], parts[right] = both, None
            after[left] = after[right]
            if after[left] < len(parts):
                before[after[left]] = left
            offer(before[left], left)
            offer(left, after[left])
        return [part for part in parts if part is not None]

    def _ends(self, word: str) -> Iterable[tuple[int, int]]:
        """(last character, length) of every piece in ``word``, by end; a character without a piece counts as one."""
        found = self.pieces.iter(word)
        if self.characters.issuperset(word):
            return found
        return sorted([*found, *((i, 1) for i, c in enumerate(word) if c not in self.characters)])

    def word_pieces(self, word: str) -> list[str]:
        """The pieces of a word with at most one leading space mark, by its prefix table."""
        last = [0] * len(word)  # the length of each prefix's last token
        compatible = self.compatible
        for end, length in self._ends(word):
            if last[end]:
                continue
            start = end + 1 - length
            if not start or compatible(word[start - last[start - 1]:start], word[start:end + 1]):
                last[end] = length
        pieces, end = [], len(word)
        while end:
            pieces.append(word[end - last[end - 1]:end])
            end -= last[end - 1]
        return pieces[::-1]

    def _encode_run(self, run: str) -> list[int]:
        word = run.lstrip(SPACE)
        spaces = len(run) - len(word)
        pieces = self.word_pieces(SPACE * min(spaces, 1) + word) if word else []
        if word:
            spaces = max(0, spaces - 1)
            if spaces and pieces[0] == SPACE:  # it joined no letter, so it belongs to the run of spaces
                spaces, pieces = spaces + 1, pieces[1:]
        if spaces:
            pieces = self.merge(SPACE * spaces) + pieces
        byte = self.processor.piece_to_id
        return [i for piece in pieces for i in ([self.ids[piece]] if piece in self.ids else
                                                [byte(f"<0x{b:02X}>") for b in piece.encode()])]

    def encode(self, text: str) -> list[int]:
        if not text:
            return []
        runs = _RUN.findall(SPACE + text.replace(" ", SPACE))
        known = self.known
        if len(known) > _CACHED_RUNS:
            known.clear()
        for run in set(runs).difference(known):
            known[run] = self._encode_run(run)
        ids = list(chain.from_iterable(map(known.__getitem__, runs)))
        for run in runs if len(text) > _CACHED_CHARS and max(map(len, runs)) > _CACHED_CHARS else ():
            if len(run) > _CACHED_CHARS:
                known.pop(run, None)
        return ids


@functools.lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of this Python process, so that later tasks find the runs of earlier ones."""
    return PieceEncoder(path)


def encode_documents(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids, decoded): each whole text's piece ids, without begin or end ids, and the text that they decode to.

    A null or empty text has no ids and decodes to an empty text.  Repeated rows give repeated results; other columns
    are not read.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model_path)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                ids = [encoder.encode(text or "") for text in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.list_(pa.int32())),
                     pa.array(encoder.processor.decode(ids), pa.string())], names=["id", "ids", "decoded"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(encode, "id bigint, ids array<int>, decoded string").withColumnRenamed("id", id_col)


def piece_id_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Number and digest of each document's piece ids, and the digest of what they decode to."""
    encoded = encode_documents(read_table(spark, tables, "documents"),
                               os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    return encoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
