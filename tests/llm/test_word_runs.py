"""Periodic runs against a search that tries every period at every place."""

import random

import numpy as np
import pytest

from ferry.llm.word_runs import SHORTEST_RUN, find_runs, periodic_runs


def all_runs(words, shortest=SHORTEST_RUN):
    found, n = {}, len(words)
    for q in range(1, n // 2 + 1):
        at = 0
        while at + q < n:
            end = at
            while end + q < n and words[end] == words[end + q]:
                end += 1
            if end - at >= q:
                found.setdefault((at, end - at + q), q)
            at = max(end, at + 1)
    return sorted(((s, n, q) for (s, n), q in found.items() if n >= shortest), key=lambda run: (run[0], run[2]))


def word_lists(rng):
    for _ in range(600):
        kinds, words = rng.choice([1, 2, 3, 5]), []
        for _ in range(rng.randrange(8)):
            unit = [rng.randrange(kinds) for _ in range(rng.randrange(1, 9))]
            words += (unit * rng.randrange(1, 9))[:rng.randrange(1, 40)]
            if rng.random() < 0.4:
                words += words[-rng.randrange(1, len(words) + 1):]
        yield words[:150]
    short, long = [0], [0, 1]
    while len(long) < 300:  # each is the one before with the one before that: runs at every scale
        short, long = long, long + short
        yield long


@pytest.mark.parametrize("shortest", [2, SHORTEST_RUN])
def test_runs_equal_a_search_of_all_periods(shortest):
    for words in word_lists(random.Random(shortest)):
        assert [tuple(run) for run in find_runs(np.array(words, np.int64), shortest).tolist()] == all_runs(words, shortest)


def test_runs_of_texts(spark):
    texts = ["a b c " * 5 + "end", "x\xa0y\x1cz\n" * 12, "one two " * 5, None, " \n", "same " * 13, "same " * 20]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: ([tuple(run) for run in r.runs], r.collapsed) for r in periodic_runs(docs).collect()}
    assert found == {0: ([(0, 15, 3)], "a b c end"), 1: ([(0, 12, 1)], "x\xa0y\x1cz"), 2: ([], " ".join(["one two"] * 5)),
                     3: ([], ""), 4: ([], ""), 5: ([(0, 13, 1)], "same"), 6: ([(0, 20, 1)], "same")}
