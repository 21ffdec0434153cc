"""Near copies by the signature forest against a comparison of all pairs, on texts made up for the test."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from starforge.llm import signature_forest as forest

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, component_id string, size int"


def made_up_texts() -> list[str | None]:
    rng = random.Random(11)
    texts: list[str | None] = [None, "", " \t", "One", "one", "a b", "A  b", "a b c d e", "a b c d e f", "x" * 60_000, " ".join(f"u{i}" for i in range(9000))]
    for family in range(12):
        text = [f"f{family}w{i}" for i in range(rng.choice([12, 60, 150]))]
        for i in range(rng.choice([2, 5, 40])):
            changed = list(text if i % 3 else texts[-1].split())
            for _ in range(rng.randint(0, len(changed) // 14)):
                changed[rng.randrange(len(changed))] = f"new{rng.randrange(500)}"
            texts.append(" ".join(changed))
    return texts + texts[20:40]


def brute_force(texts):
    sets = []
    for text in texts:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORDS.findall(text or "")]
        sets.append({tuple(words[j:j + 2]) for j in range(max(1, len(words) - 1))} if words else set())
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), g, i == g) for i, (s, g) in enumerate(zip(sets, group))}


@pytest.mark.parametrize("region, part", [(forest.REGION, forest.PART_SHINGLES), (6, 1500)], ids=["production", "dense regions and large parts"])
def test_near_copies(spark, monkeypatch, region, part):
    monkeypatch.setattr(forest, "REGION", region)
    monkeypatch.setattr(forest, "PART_SHINGLES", part)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)] + [(30, texts[30], "clash", 1)], SCHEMA).repartition(3)
    found = forest.near_copies(docs).collect()
    assert len(found) == len(texts) + 1
    assert {r.doc_id: tuple(r[1:]) for r in found} == brute_force(texts)


def test_empty_table_and_missing_ids(spark):
    assert forest.near_copies(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "same words here", "", 0), (7, "same words here", "", 0), (None, "other words", "", 0)]
    found = forest.near_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found) == [(0, 0, True), (0, 7, False), (7, 7, True)]


def test_runs_stay_together():
    keys = np.repeat(np.arange(40), np.random.default_rng(0).integers(1, 9, 40))
    table = pa.RecordBatch.from_arrays([pa.array(keys), pa.array(range(len(keys)))], ["key", "row"])
    runs = list(forest.whole_runs(iter([table.slice(at, 7) for at in range(0, len(keys), 7)])))
    assert [r for run in runs for r in run.column(1).to_pylist()] == list(range(len(keys)))
    seen = [set(run.column(0).to_pylist()) for run in runs]
    assert sum(map(len, seen)) == 40


def test_orders_are_laid_out_once(spark, monkeypatch):
    monkeypatch.setattr(forest, "REGION", 6)
    sets = spark.range(40).selectExpr("id AS set_id", "cast(repeat('a', 64) AS binary) AS signature")
    edges = forest.candidate_edges(sets)
    assert "explode" not in edges._jdf.queryExecution().optimizedPlan().toString()
    assert {v for r in edges.collect() for v in r} == set(range(40))


def test_all_depths_are_compared_together(spark, monkeypatch):
    monkeypatch.setattr(forest, "REGION", 6)
    sets = spark.range(40).selectExpr("id AS set_id", "cast(repeat('a', 64) AS binary) AS signature")
    plan = forest.candidate_edges(sets)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 2


def test_links_between_some_sets_and_the_others():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 30, n)).astype(np.uint64) for n in rng.integers(15, 120, 80)]
    asked = rng.random(80) < 0.4
    found = {(x, y) for x, others in forest.links_between(sets, asked) for y in others.tolist()}
    every = [set(s.tolist()) for s in sets]
    assert found == {(x, y) for x in np.flatnonzero(asked) for y in np.flatnonzero(~asked) if 100 * len(every[x] & every[y]) >= 80 * len(every[x] | every[y])}
    assert found and not list(forest.links_between(sets[:3], np.ones(3, bool)))
