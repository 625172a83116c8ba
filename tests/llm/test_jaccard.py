"""Jaccard groups against a comparison of all pairs.  All texts are made up."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tailwag.llm import jaccard
from tailwag.llm.rows import likely

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, n string"


def groups(rows):
    """(doc_id, set size, smallest doc_id reachable) of each row, from all pairs."""
    sets = []
    for _, text in rows:
        words = WORD.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))
        sets.append({tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if l == high else l for l in label]
    least = {}
    for (doc_id, _), l in zip(rows, label):
        if doc_id is not None:
            least[l] = min(doc_id, least.get(l, doc_id))
    return sorted(((i, len(s), least.get(l)) for (i, _), s, l in zip(rows, sets, label)), key=str)


def changed(draw, words, times):
    """The words with ``times`` of them replaced."""
    words = list(words)
    for _ in range(times):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10 ** 6)}"
    return words


@pytest.mark.parametrize("crowd,rounds", [(4_000_000, 8), (900, 8), (900, 1)], ids=["whole regions", "settled by pivots", "in pieces"])
def test_groups_equal_brute_force(spark, crowd, rounds):
    draw = random.Random(3)
    fresh = lambda n: [f"w{draw.randrange(3000)}" for _ in range(n)]
    passage, rows = fresh(60), [None, "", " \n", "One", "one", "a b c", "A  b\tc", "a b c d", "x " * 3000]
    for _ in range(12):
        first = fresh(draw.randint(20, 150))
        rows += [" ".join(changed(draw, first, draw.randint(0, 6))) for _ in range(6)]
    crowded = fresh(120)  # chains of ever more changed copies, and one large group
    for _ in range(60):
        rows.append(" ".join(changed(draw, crowded, draw.randint(0, 5))))
    for _ in range(25):
        crowded = changed(draw, crowded, 2)
        rows.append(" ".join(crowded))
    rows += [" ".join(fresh(draw.randint(5, 40)) + passage + fresh(10)) for _ in range(40)]
    rows = list(enumerate(rows)) + [(None, "a b c"), (7, "a b c d"), (None, "no id at all here")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(4)
    got = jaccard.like_sets(docs, crowd=crowd, rounds=rounds).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got), key=str) == groups(rows)


def test_likeness_at_the_limit():
    one = np.arange(100, dtype=np.uint64)
    assert jaccard.join_sets([one, one[:85]], 85).tolist() == [0, 0] and jaccard.join_sets([one, one[:84]], 85).tolist() == [0, 1]


def test_outlines_part_only_unlike_sets():
    draw = np.random.default_rng(5)
    sets = [draw.integers(0, 1 << 64, 300, np.uint64) for _ in range(60)]
    sets += [np.concatenate([s[:-k], draw.integers(0, 1 << 64, k, np.uint64)]) for s in sets[:20] for k in (1, 12, 24)]
    outlines = np.array([np.bincount((s >> np.uint64(58)).astype(int), minlength=64) for s in sets]).astype(np.uint8)
    labels = jaccard.part_by_outline(outlines, np.full(len(sets), 300), 85)
    assert all(labels[60 + 3 * i + k] == labels[i] for i in range(20) for k in range(3)) and len(set(labels)) > 50


def test_fine_outlines_part_long_sets(spark):
    """Long texts that aren't alike look so in 64 parts, but not in the finer ones; what is alike stays together."""
    draw = np.random.default_rng(7)
    sets = [draw.integers(0, 1 << 64, n, np.uint64) for n in [6000] * 20 + [880]]
    sets += [np.concatenate([s[:-400], draw.integers(0, 1 << 64, 400, np.uint64)]) for s in sets[:5]] + [np.append(sets[20], draw.integers(0, 1 << 64, 40, np.uint64))]
    def left(parts, least):
        rows = [(0, i, len(s), jaccard._outline(s, parts) if len(s) >= least else None) for i, s in enumerate(sets)]
        table = spark.createDataFrame(rows, "pivot long, node long, n long, outline binary").coalesce(1)
        return sorted((r.pivot, r.node) for r in jaccard._part_regions(table, 85, parts, least).collect())
    assert len(left(64, 0)) == len(sets)
    assert left(jaccard.FINE, jaccard.LONG) == sorted((i, j) for i in range(5) for j in (i, 21 + i)) + [(20, 20), (20, 26)]


def test_only_likely_rows_are_kept(spark):
    rows = spark.range(-5000, 5000).selectExpr("id _row_id", "xxhash64(id) _row_hash")
    wanted = rows.where("_row_id % 20 = 0")
    kept = likely(rows, wanted)
    assert wanted.exceptAll(kept).isEmpty() and kept.count() < 1500
    assert likely(rows, wanted.limit(0)).isEmpty()


def test_regions_are_parted(spark):
    rows = [(p, 100 * p + i, 50, bytes([i * 5 % 250] * 64)) for p in (1, 2, 3) for i in range(2 if p == 2 else 3)]
    table = spark.createDataFrame(rows, "pivot long, node long, n long, outline binary").coalesce(1)
    assert jaccard._part_regions(table, 85).count() == 0  # all unlike
    same = table.selectExpr("pivot", "node", "n", "cast(repeat('a', 64) as binary) outline")
    assert sorted((r.pivot, r.node) for r in jaccard._part_regions(same, 85).collect()) == [(r[0] * 100, r[1]) for r in rows]


def test_empty_table(spark):
    assert jaccard.like_sets(spark.createDataFrame([], SCHEMA)).count() == 0
