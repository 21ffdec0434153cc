"""The filter audit against a plain run of every order."""

from itertools import permutations

from starforge.llm import filter_audit

WORDS = " ".join(f"w{i}" for i in range(120))
#: (id, lang, text), made up for the test: each fails another set of filters
ROWS = [
    (1, "en", WORDS), (2, "en", WORDS), (3, "de", WORDS), (4, "en", None), (5, None, ""), (6, "", "short # TEXT"), (7, "de", "a " * 200),
    (8, "de", WORDS.upper()), (9, "fr", WORDS + " |"), (10, "en", "a " * 200), (11, "fr", "\x0b" + WORDS), (12, "en", "é" * 50 + "ABCDE"),
    (None, "fr", "\x0b" + WORDS), (13, "de", "x" * 70_000), (14, "en", "short # TEXT"),
]
LABELS = [(1, 1, 0), (2, 1, 1), (3, 0, 1), (4, 1, None), (8, 1, 0), (8, 0, 1), (99, 1, 1)]


def failed(row, seen):
    text = row[2] or ""
    words = text.split()
    checks = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text),
              "D": any(c in "#$%&*|" for c in text), "E": any(t == text and (row[0] is None or i is not None and i < row[0]) for i, t in seen if i != row[0])}
    return {f for f, fails in checks.items() if fails}


def brute_force(rows, labels):
    seen = [(i, t or "") for i, _, t in rows]
    docs = [(lang or "", failed((i, lang, t), seen), any(l[0] == i and l[1] == 1 for l in labels), any(l[0] == i and l[2] == 1 for l in labels)) for i, lang, t in rows]
    found, shares = {}, {}
    for part in {d[0] for d in docs}:
        for order in map("".join, permutations("ABCDE")):
            left = [d for d in docs if d[0] == part]
            everyone = left
            for step, f in enumerate(order, 1):
                out = [d for d in left if f in d[1]]
                left = [d for d in left if f not in d[1]]
                shares[part, f] = shares.get((part, f), 0) + len(out)
                found[part, order, step] = [len(left), len(out), sum(f in d[1] for d in everyone) - len(out), sum(d[1] == {f} for d in everyone),
                                            sum(d[2] for d in out), sum(d[3] for d in out)]
    return {key: (*value, shares[key[0], key[1][key[2] - 1]]) for key, value in found.items()}


def test_audit_equals_a_run_of_every_order(spark):
    docs = spark.createDataFrame([(*r, 0) for r in ROWS], "doc_id long, lang string, text string, fails int")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    rows = filter_audit.audit_orders(filter_audit.failure_counts(docs, labels)).collect()
    assert len(rows) == 4 * 120 * 5
    assert {tuple(r[:3]): tuple(r[3:]) for r in rows} == brute_force(ROWS, LABELS)


def test_empty_table_has_no_parts(spark):
    docs, labels = spark.createDataFrame([], "doc_id long, lang string, text string"), spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    assert filter_audit.audit_orders(filter_audit.failure_counts(docs, labels)).count() == 0


def test_orders_through_each_edge_are_counted():
    edges = filter_audit.lattice_edges("ABCD")
    assert all(count == len(orders) for _, _, count, orders in edges) and len(edges) == 4 * 2**3
