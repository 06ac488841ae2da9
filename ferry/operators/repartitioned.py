"""Moving a keyed topic to another number of partitions.

Producers place a record by a hash of its key, so after a change of the
partition count a key's new records go elsewhere than its old ones and lose
their order.  Copying the topic with the producers' own hash keeps each key in
one partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.operators.ordinal import offset_ordinals

# 32-bit MurmurHash2 as producers use it: multiplier and seed.
_MULTIPLIER, _SEED = 0x5BD1E995, 0x9747B28C
_WORD = 0xFFFFFFFF
_CHUNK = 1 << 16  # offsets of all source partitions that are numbered together


def _mixed(h: Column) -> Column:
    return (h * F.lit(_MULTIPLIER)).bitwiseAND(F.lit(_WORD))  # below 2^63, since the multiplier has 31 bits


def _folded(h: Column, bits: int) -> Column:
    return h.bitwiseXOR(F.shiftright(h, bits))


def key_hash(key: Column) -> Column:
    """Unsigned 32-bit MurmurHash2 of binary ``key``; null for null."""
    size = F.octet_length(key).cast("bigint")

    def word(at: Column) -> Column:
        """Up to four bytes from ``at`` as a little-endian number."""
        at = at.cast("int")
        turned = F.concat(*(F.substring(key, at + i, F.lit(1)) for i in (4, 3, 2, 1)))
        return F.coalesce(F.conv(F.hex(turned), 16, 10).cast("bigint"), F.lit(0).cast("bigint"))

    words = F.floor(size / 4)
    places = F.when(words > 0, F.sequence(F.lit(0).cast("bigint"), words - 1)).otherwise(F.array().cast("array<bigint>"))
    return F.aggregate(
        places, size.bitwiseXOR(F.lit(_SEED)),
        lambda h, i: _mixed(h).bitwiseXOR(_mixed(_folded(_mixed(word(i * 4)), 24))),
        lambda h: _folded(_mixed(_folded(F.when(size % 4 > 0, _mixed(h.bitwiseXOR(word(words * 4)))).otherwise(h), 13)), 15))


def repartition_topic(records: DataFrame, partitions: int, chunk: int = _CHUNK) -> DataFrame:
    """``records`` of one topic with their place among ``partitions``.

    ``partition`` and ``offset`` become the new place, ``src_partition`` and
    ``src_offset`` hold the old one; other columns stay.  A keyed record goes
    where producers send its key, and an empty key is a key.  Records without
    one are spread by a hash of their old place.  New offsets have no gaps, and
    records follow their old offsets, those of equal offset their old
    partitions.  They are numbered in chunks of old offsets, so no task holds a
    whole partition, however common one key is.  Addresses must be unique.
    """
    spread = F.pmod(F.xxhash64("partition", "offset"), F.lit(partitions))
    keyed = key_hash(F.col("key")).bitwiseAND(F.lit(0x7FFFFFFF)) % partitions
    placed = records.withColumn("_to", F.coalesce(keyed, spread).cast("int"))
    placed = offset_ordinals(placed, ["_to"], chunk, out="_at", ties=["partition"])
    return (placed.withColumnsRenamed({"partition": "src_partition", "offset": "src_offset"})
            .withColumnsRenamed({"_to": "partition", "_at": "offset"}))
