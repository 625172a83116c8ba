"""Ranked search against a score of every pair.  All texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tailwag.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORDS = [f"{a}{b}" for a in ("Mill", "sea", "ri", "stöne", "漢", "7") for b in ("", "er", "x", "Y", "9", "ing", "-a", " b")]


def ranked(docs, items, k):
    """Every document's score for every item, the best first."""
    found = lambda text: TERM.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))
    held = [(i, Counter(found(t))) for i, t in docs]
    held = [(i, c) for i, c in held if c]
    total, length = len(held), sum(sum(c.values()) for _, c in held)
    holding = Counter(t for _, c in held for t in c)
    out = []
    for item, text in set(items):
        scores = []
        for i, c in held:
            long = 10 + (90 * sum(c.values()) * total) // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * holding[t] + 1))) * ((10 ** 9 * c[t]) // (1000 * c[t] + 8 * long))
                        for t in set(found(text)) if t in c)
            if score > 0:
                scores.append((-score, i is None, i))
        out += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [4096, 9])
def test_matches_equal_brute_force(spark, block):
    draw = random.Random(4)
    text = lambda n: " ".join(draw.choices(WORDS, [1 / (i + 1) for i in range(len(WORDS))], k=n))
    docs = [(i, text(draw.randint(1, 60))) for i in range(400)]
    docs += [(1000 + i, docs[7][1]) for i in range(30)] + [(2000, None), (2001, ""), (2002, "... !!"), (2003, text(30_000)), (5, docs[9][1]), (None, docs[8][1])]
    items = [(i, text(draw.randint(1, 12))) for i in range(25)] + [(90, None), (91, "?"), (92, "unheard"), (3, "sea"), (93, "SEA sea"), (93, "SEA sea")]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, n int").repartition(3)
    asked = spark.createDataFrame([(*i, "x") for i in items], "item_id int, text string, score string")
    got = lexical.best_documents(table, asked, k=7, block_items=block).collect()
    assert sorted(map(tuple, got)) == ranked(docs, items, 7)


def test_pairs_of_nodes_are_skipped():
    import numpy as np

    draw = np.random.default_rng(1)
    items = [np.arange(20 * i, 20 * i + 20) for i in range(64)]
    rows = np.repeat(np.arange(2048), 10)  # documents of one subject stand together
    columns = rows // 32 * 20 + np.tile(np.arange(10), 2048)
    best = lexical.Matches(64, 5)
    scored, pairs = lexical.search_trees(items, np.arange(2048), rows, columns, draw.integers(1, 1000, len(rows)), best)
    assert scored < pairs / 50 and len(best.rows) == 64 * 5


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    one = spark.createDataFrame([(1, "the sea")], "doc_id long, text string")
    assert lexical.best_documents(docs, items).count() == 0 and lexical.best_documents(one, items).count() == 0
    assert lexical.best_documents(docs, one.withColumnRenamed("doc_id", "item_id")).count() == 0
