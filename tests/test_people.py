"""Profiles of one person against a comparison of all pairs.  All names and emails are made up."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tailwag.operators import people


def near(s, t):
    """At most one edit apart."""
    if len(s) > len(t):
        s, t = t, s
    i = next((i for i, (a, b) in enumerate(zip(s, t)) if a != b), len(s))
    return len(t) - len(s) <= 1 and (s[i + 1:] == t[i + 1:] if len(s) == len(t) else s[i:] == t[i + 1:])


def same_people(rows):
    """All pairs of (user_id, name, email) compared: user_id, person_id, profiles."""
    clean = {u: (" ".join(n.lower().split()), " ".join(e.lower().split())) for u, n, e in rows if n and e and n.strip() and e.strip()}
    links = {u: [v for v, (m, f) in clean.items() if near(n, m) and near(e, f)] for u, (n, e) in clean.items()}
    root, before = {u: u for u in clean}, None
    while root != before:
        before, root = root, {u: min(root[v] for v in links[u]) for u in root}
    sizes = Counter(root.values())
    return sorted((u, r, sizes[r]) for u, r in root.items() if sizes[r] > 1)


@pytest.mark.parametrize("crowd", [people.CROWD, 2])
def test_people_equal_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(people.alike, "__defaults__", (crowd,))
    draw = random.Random(5)
    rows = [("A1", "Zoë  Li ", " ZL@x.test"), ("A2", "zoë li", "zl@x.test"), ("A3", None, "zl@x.test"), ("A4", "zoë li", " \t"),
            ("A5", "zo🐕 li", "l@x.test"), ("A6", "a", "b"), ("A7", "b", "c"), ("A8", "ab", "c"), ("A2", "zoë li", "zl@x.test")]
    rows += [(f"P{i:03d}", "".join(draw.choices("ab", k=draw.randint(1, 5))), "".join(draw.choices("xyz", k=draw.randint(1, 5)))) for i in range(150)]
    got = people.same_person(spark.createDataFrame(rows, "user_id string, name string, email string").repartition(3))
    assert sorted(map(tuple, got.collect())) == same_people(rows)


def test_no_profiles(spark):
    assert people.same_person(spark.createDataFrame([], "user_id string, name string, email string")).count() == 0


def test_profiles_are_never_broadcast(spark):
    """Their keys are many times the profiles, so no estimate of the profiles' size may have them collected."""
    profiles = spark.createDataFrame([("A1", "zo li", "zl@x.test"), ("A2", "zo lo", "zl@x.test")], "id string, name string, email string")
    links = people.alike(profiles)
    for rows in (links, people.same_person(profiles.withColumnRenamed("id", "user_id"))):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert [tuple(r) for r in links.collect()] == [("A1", "A2")]
