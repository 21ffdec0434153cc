"""Customer identities against a plain union-find, with long chains and a shared email."""

from __future__ import annotations

import random

from starforge.operators.components import connected_components
from starforge.plans.identities import resolve_identities


def _masters(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for cid, email in rows:
        ends = ([("customer_id", cid)] if cid is not None else []) + ([("email", email)] if email else [])
        for end in ends:
            parent[find(end)] = find(ends[0])
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    out = {}
    for members in groups.values():
        ids, emails = [v for k, v in members if k == "customer_id"], [v for k, v in members if k == "email"]
        master = str(min(ids)) if ids else min(emails)
        out.update({(k, str(v)): master for k, v in members})
    return out


def test_identities_equal_union_find(spark):
    rng = random.Random(4)
    chain = [(1000 + i // 2, f"c{(i + 1) // 2}@x") for i in range(1000)]          # one customer through 1,000 links
    shared = [(5000 + i, "Guest@x") for i in range(300)]                          # one email with many ids
    pairs = [(rng.randrange(10000, 10400), f"r{rng.randrange(400)}@x") for _ in range(300)]
    odd = [(None, "alone@x"), (7, None), (8, ""), (None, None), (None, ""), (9, "guest@x"), (10, "Guest@x "), (9, "guest@x"), (-3, "alone2@x"), (12, "alone2@x")]
    rows = chain + shared + pairs + odd
    rng.shuffle(rows)
    found = resolve_identities(spark.createDataFrame(rows, "sale_customer_id int, customer_email string")).collect()
    assert len(found) == len({(r.kind, r.identifier) for r in found})
    assert {(r.kind, r.identifier): r.master_id for r in found} == _masters(rows)


def test_no_pairs_have_no_components(spark):
    assert connected_components(spark.createDataFrame([("a", "a")], "a string, b string")).count() == 0
    assert resolve_identities(spark.createDataFrame([], "sale_customer_id int, customer_email string")).count() == 0


def test_planned_size_does_not_grow_with_the_rounds(spark):
    roots = connected_components(spark.range(100).selectExpr("id AS a", "id + 1 AS b"))
    assert len(str(roots._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) < 8
    assert roots.count() == 101 and roots.select("root").distinct().count() == 1
