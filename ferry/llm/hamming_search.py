"""Nearest neighbours by multi-index hashing.

Vectors become 64-bit codes: centred, turned by a rotation learned so that signs lose least (iterative quantisation), and
cut at zero.  Each shard of the table indexes its codes eight times, once by each byte.  A code within Hamming radius r
of the query differs from it by at most r // 8 bits in some byte, so probing the bytes that near finds every such code;
their vectors are then ranked by exact distance, and the best of all shards make the answer.  The radius is learned as
well, so that the codes of nearly all true neighbours lie within it.

Rows go to shards at random, so equal or crowded vectors never crowd a task, and a shard meets the queries in blocks of
bounded size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferry.sources.tables import read_table

BITS, BYTES = 64, 8
SAMPLE_VECTORS = 10_000  # from which rotation and radius are learned, on average at most
COVERED = 0.97  # share of true neighbours in the sample that the radius takes in
SHARD_ROWS, QUERY_BLOCK = 131_072, 32_768
LEAST_SHARD = 4_096
_BIT_COUNT = np.array([bin(i).count("1") for i in range(256)], np.uint8)


class Codes:
    """Rotation, centre and radius, learned from a sample of vectors."""

    def __init__(self, sample: np.ndarray, neighbours: int, rounds: int = 30):
        n, dim = sample.shape
        rng = np.random.default_rng(7)
        self.centre = sample.mean(0)
        centred = sample - self.centre
        _, axes = np.linalg.eigh(centred.T @ centred)
        # Short vectors are spread over all bits, long ones keep their main directions.
        basis = axes[:, ::-1][:, :BITS] if dim >= BITS else axes @ np.linalg.qr(rng.normal(size=(BITS, dim)))[0].T
        turned = centred @ basis
        rotation = np.linalg.qr(rng.normal(size=(BITS, BITS)))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(turned.T @ np.where(turned @ rotation > 0, 1.0, -1.0))
            rotation = left @ right
        self.rotation = basis @ rotation
        codes = self.encode(sample)
        seen = []
        for i in range(0, n, max(1, n // 200)):
            distance = ((sample - sample[i]) ** 2).sum(1)
            distance[i] = np.inf
            near = np.argsort(distance, kind="stable")[:min(neighbours, n - 1)]
            seen.append(_BIT_COUNT[codes[near] ^ codes[i]].sum(1))
        self.radius = int(np.quantile(np.concatenate(seen), COVERED)) if n > 1 else BITS

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Each vector's code as eight bytes."""
        return np.packbits((vectors - self.centre) @ self.rotation > 0, axis=1)


class ByteIndex:
    """Codes ordered by each of their bytes."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = [np.argsort(codes[:, b], kind="stable") for b in range(BYTES)]
        self.start = [np.searchsorted(codes[order, b], np.arange(257)) for b, order in enumerate(self.order)]

    def within(self, code: np.ndarray, radius: int, least: int) -> np.ndarray:
        """Rows whose code is within ``radius``; if they are fewer than ``least``, the radius grows until they aren't."""
        least = min(least, len(self.codes))
        while True:
            found = np.zeros(len(self.codes), bool)
            for b in range(BYTES):
                order, start = self.order[b], self.start[b]
                for value in np.flatnonzero(_BIT_COUNT[np.arange(256) ^ code[b]] <= radius // BYTES).tolist():
                    found[order[start[value]:start[value + 1]]] = True
            rows = np.flatnonzero(found)
            rows = rows[_BIT_COUNT[self.codes[rows] ^ code].sum(1, dtype=np.int64) <= radius]
            if len(rows) >= least:
                return rows
            radius += BYTES


def usable(vector: Column, dim: int) -> Column:
    """Whether a vector takes part: ``dim`` finite components that aren't all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == dim) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding", sample_vectors: int = SAMPLE_VECTORS) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` nearest rows found for each row where ``is_query`` holds, by Euclidean
    distance, nearest first, ties to the smaller id.  A query is no neighbour of its own; with fewer other rows, all
    are returned.

    Vectors of the most common length take part, unless they are null, zero or hold null or non-finite components.  An
    empty table gives no rows.  Other columns are not read.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("v"),
                          F.coalesce(is_query, F.lit(False)).alias("query")).where("id is not null")
    lengths = rows.groupBy(F.size("v").alias("dim")).agg(F.count(F.lit(1)).alias("n"), F.count_if("query").alias("q"))
    common = lengths.where("dim > 0").orderBy(F.desc("n"), "dim").first()
    out = "query_id bigint, id bigint, score double"
    if common is None:
        return spark.createDataFrame([], "query_id bigint, rank int, id bigint, score double").withColumnRenamed("id", id_col)
    dim, n, n_queries = common["dim"], common["n"], common["q"]
    rows = rows.where(usable(F.col("v"), dim))
    drawn = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < 1_000_000 * sample_vectors / n).orderBy("id")
    sample = np.array([r["v"] for r in drawn.select("v").collect()]).reshape(-1, dim)
    codes = Codes(sample, k) if len(sample) else Codes(np.eye(dim), k)

    parallel = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shards = max(-(-n // SHARD_ROWS), min(parallel, -(-n // LEAST_SHARD)))
    blocks = max(1, -(-n_queries // QUERY_BLOCK))
    part = lambda parts: F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    each = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    held = rows.select("id", "v", part(shards).alias("shard")).select("*", each(blocks).alias("block"))
    asked = rows.where("query").select("id", "v", part(blocks).alias("block")).select("*", each(shards).alias("shard"))

    def search(queries: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(shard):
            ids, table = shard["id"].to_numpy(), np.stack(shard["v"])
            index = ByteIndex(codes.encode(table))
            wanted = np.stack(queries["v"])
            for query, vector, code in zip(queries["id"], wanted, codes.encode(wanted)):
                near = index.within(code, codes.radius, k + 1)  # one may be the query itself
                near = near[ids[near] != query]
                score = np.sqrt(((table[near] - vector) ** 2).sum(1))
                best = np.lexsort((ids[near], score))[:k]
                found.append(pd.DataFrame({"query_id": query, "id": ids[near[best]], "score": score[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []})

    keys = ["shard", "block"]
    best = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInPandas(search, out)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    best = best.withColumn("rank", rank).where(F.col("rank") <= k)
    return best.select("query_id", "rank", F.col("id").alias(id_col), "score")


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_neighbours(read_table(spark, tables, "embeddings"), F.col("vec_id") % 100 == 0)
