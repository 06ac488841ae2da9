"""Neighbour search against a comparison with every vector."""

import numpy as np
from pyspark.sql import functions as F

from ferry.llm.hamming_search import ByteIndex, nearest_neighbours


def test_index_finds_every_code_within_the_radius():
    codes = np.random.default_rng(1).integers(0, 256, (3_000, 8), dtype=np.uint8)
    distance = np.unpackbits(codes ^ codes[0], axis=1).sum(1)
    for radius in (0, 5, 20, 30):
        assert ByteIndex(codes).within(codes[0], radius, 1).tolist() == np.flatnonzero(distance <= radius).tolist()


def test_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = np.concatenate([rng.normal(size=(1_500, 32)), np.tile(rng.normal(size=32), (30, 1))])
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 32, [None] + [1.0] * 31, [float("nan")] * 32, [float("inf")] + [1.0] * 31, [1.0]]
    rows += [(2_000 + 100 * i, v, None) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, id string")
    found = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 100 == 0).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = r
    assert sorted(found) == list(range(0, len(vectors), 100))
    hits = 0
    for query, ranks in found.items():
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        distance[query] = np.inf
        best = set(np.lexsort((np.arange(len(vectors)), distance))[:10].tolist())
        assert sorted(ranks) == list(range(1, 11))
        assert all(r.score == distance[r.vec_id] for r in ranks.values())
        hits += len(best & {r.vec_id for r in ranks.values()})
    assert hits >= 0.9 * 10 * len(found)
    assert nearest_neighbours(table.where("vec_id < 3"), F.col("vec_id") == 0).count() == 2
    assert nearest_neighbours(table.where("vec_id < 0"), F.col("vec_id") == 0).isEmpty()
