"""Dropping repeated captures of a topic's records with one bit of state per offset.

A stream may deliver a record again at any time, so which records were seen has to be kept for good.  Instead of one state
row per record there is one per topic partition and chunk of offsets, holding a bitmap, and a chunk that is complete keeps
only a mark.  The state of a topic is then an eighth of a byte per offset where offsets are missing, and next to nothing
where none are.  Chunks also spread a busy partition over tasks.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

CHUNK_OFFSETS = 1 << 16
COMPLETE = b""


def _unseen(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    bits = state.get[0] if state.exists else None
    if bits == COMPLETE:
        return
    seen = np.zeros(CHUNK_OFFSETS, bool) if bits is None else np.unpackbits(np.frombuffer(bits, np.uint8)).astype(bool)
    before = np.count_nonzero(seen)
    for rows in batches:
        place = rows["offset"].to_numpy() % CHUNK_OFFSETS
        new = ~seen[place] & ~rows["offset"].duplicated().to_numpy()
        seen[place] = True
        if new.any():
            yield rows.loc[new, rows.columns != "_chunk"]
    if np.count_nonzero(seen) > before:
        state.update((COMPLETE if seen.all() else np.packbits(seen).tobytes(),))


def first_captures(stream: DataFrame) -> DataFrame:
    """Each record of a stream once, whenever it is repeated; the columns stay as they are."""
    chunked = stream.withColumn("_chunk", F.floor(F.col("offset") / CHUNK_OFFSETS))
    return chunked.groupBy("topic", "partition", "_chunk").applyInPandasWithState(
        _unseen, stream.schema, "seen binary", "append", GroupStateTimeout.NoTimeout)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
