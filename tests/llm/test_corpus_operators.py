"""Each corpus operator against a plain version of its own, on small and odd documents made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starforge.llm import exact_copies, mixing, personal_data, quality, repeated_passages, shards, url_rules, weighted_fingerprints, word_bpe
from starforge.llm.components import connected_components

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, lang string, kept string, size int"


def made_up_texts() -> list[str | None]:
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgé", k=rng.randint(1, 6))) for _ in range(3000)]
    passage = rng.choices(words, k=60)
    long = rng.choices(words, k=6000)
    texts: list[str | None] = [None, "", " ", "One", "one", "a b  c", "a b\tc", " a b c", " ".join(long), "x" * 50_000, "A B C D e", "a b c d E"]
    for i in range(60):
        own = rng.choices(words, k=rng.choice([3, 19, 20, 21, 80, 200]))
        texts.append(" ".join(own))
        if i % 3 == 0:  # a near copy, an exact copy and a text with the shared passage
            changed = list(own)
            changed[rng.randrange(len(changed))] = "changed"
            texts += [" ".join(changed), " ".join(own), " ".join(own[:7] + passage[i % 30:] + own[7:])]
    texts.append(" ".join(passage + passage))
    return texts


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    return [(i * 3, t, ("a", "b", None)[i % 3] if i % 2 else "a", None if i % 5 else "en", "clash", 1) for i, t in enumerate(made_up_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def test_exact_copies(docs, rows):
    groups: dict[str, list[int]] = {}
    for i, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    found = by_id(exact_copies.find_copies(docs))
    assert len(found) == len(rows)
    for text, ids in groups.items():
        for i in ids:
            r = found[i]
            assert (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) == (min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
    assert exact_copies.drop_copies(docs).columns == docs.columns
    assert exact_copies.drop_copies(docs.union(docs)).count() == len(groups)


def test_rice_code_round_trip():
    values = np.sort(np.random.default_rng(1).integers(0, 1 << 30, 500))
    values[10] = values[9]
    assert (exact_copies.rice_decode(*exact_copies.rice_encode(values, 9), len(values), 9) == values).all()


def test_mixing_reaches_targets(docs, rows):
    found = by_id(mixing.mix_sources(docs))
    sources = {i: s for i, _, s, *_ in rows}
    taken, targets = Counter(), {}
    for i, r in found.items():
        assert r["size"] == len(WORDS.findall(rows[i // 3][1] or "")) and 0 <= r["taken"] <= 3 * r["size"]
        taken[sources[i]] += r["taken"]
        targets[sources[i]] = r["target"]
    assert sum(targets.values()) == pytest.approx(sum(r["size"] for r in found.values()))
    assert all(abs(taken[s] - t) <= 1 for s, t in targets.items())
    assert found == by_id(mixing.mix_sources(docs.repartition(5)))


def test_repeated_passages(docs, rows):
    found, seen = by_id(repeated_passages.remove_repeats(docs)), set()
    for i, text, *_ in rows:
        words = WORDS.findall(text or "")
        gone = set()
        for j in range(len(words) - 19):
            window = tuple(words[j:j + 20])
            gone.update(range(j, j + 20)) if window in seen else seen.add(window)
        assert (found[i]["n_words"], found[i]["kept"]) == (len(words), " ".join(w for j, w in enumerate(words) if j not in gone))


def near_copies() -> list[str]:
    """Made-up texts with more and more changes of one text, so that some are only linked through others."""
    rng = random.Random(5)
    text, texts = [f"w{i}" for i in range(120)], []
    for i in range(60):
        changed = list(text if i % 3 else texts[-1].split() if texts else text)
        for _ in range(rng.randint(1, 4)):
            changed[rng.randrange(120)] = f"new{rng.randrange(500)}"
        texts.append(" ".join(changed))
    return texts


def test_repeated_passages_keep_one_text_of_rows_that_share_an_id(spark):
    words = [f"w{i}" for i in range(60)]
    first, other = " ".join(words[:30]), " ".join(words[30:])
    rows = [(7, first), (7, first), (7, other), (None, other), (9, first), (9, "short")]
    found = repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["n_words"], r["n_removed"]) for r in found) == [
        (0, 30, 0), (7, 30, 0), (7, 30, 30), (7, 30, 30), (9, 1, 0), (9, 30, 30)]


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)]
    roots = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert len({roots[i] for i in range(41)}) == 1 and len({roots[100 + i] for i in range(30)}) == 1 and roots[0] != roots[100]


def _planned_digits(df):
    """Length of the number of bytes that Spark expects ``df`` to have."""
    return len(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def test_planned_size_does_not_grow_with_the_rounds(spark):
    roots = connected_components(spark.range(100).selectExpr("xxhash64(id) AS a", "xxhash64(id + 1) AS b"))
    assert _planned_digits(roots) < 8 and roots.count() == 101 and roots.select("root").distinct().count() == 1


def test_hilbert_neighbours_touch():
    grid = np.array(np.meshgrid(*[range(8)] * 3)).reshape(3, -1)
    path = grid[:, np.argsort(shards.hilbert_index(grid, 3))]
    assert (np.abs(np.diff(path)).sum(0) == 1).all()


def test_shards_are_even_and_gapless(docs, rows):
    found = shards.assign_shards(docs, 7).toPandas()
    slots = found.groupby("shard").slot.apply(sorted)
    assert len(found) == len(rows) and max(map(len, slots)) - min(map(len, slots)) <= 1
    assert all(s == list(range(len(s))) for s in slots)


def test_encoding_equals_the_library(docs, rows):
    path = word_bpe.tokenizer_file()
    extra = docs.limit(1).withColumn("text", F.lit("I'll x<|endoftext|>Y \u0085 ΑΣ 123 é"))
    library, found = Tokenizer.from_file(path), word_bpe.encode_documents(docs.union(extra.withColumn("doc_id", F.lit(-1).cast("long"))), path)
    texts = {i: t or "" for i, t, *_ in rows} | {-1: "I'll x<|endoftext|>Y \u0085 ΑΣ 123 é"}
    for i, r in by_id(found).items():
        ids = library.encode(texts[i], add_special_tokens=False).ids
        assert (r["n_tokens"], r["ids"], r["decoded"]) == (len(ids), " ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False))


def test_encoding_of_words_looks_up_needed_prefixes_only():
    """The long words are made up."""
    path, rng = word_bpe.tokenizer_file(), random.Random(4)
    library, encoder = Tokenizer.from_file(path), word_bpe.WordEncoder(path)
    words, asked, find = ["because", "people"], [], encoder.last_token
    encoder.last_token = lambda *a: asked.append(a) or find(*a)
    encoder.encode_words(set(words))
    assert len(asked) == len(words)  # each is a token of its own
    words += ["".join(rng.choices("abcdeinorst", k=n)) for n in (1, 2, 99, 100, 101, 102, 5000)] + ["a" * 3000, "a" * 3001 + "b"]
    encoder.encode_words(set(words))
    assert [encoder.words[w].decode() for w in words] == [" ".join(map(str, library.encode(w).ids)) for w in words]


def test_decoding_equals_the_library():
    path = word_bpe.tokenizer_file()
    library, encoder = Tokenizer.from_file(path), word_bpe.WordEncoder(path)
    ids = random.Random(5).sample(range(library.get_vocab_size()), 500)
    assert encoder.decode(" ".join(map(str, ids)).encode()).decode() == library.decode(ids, skip_special_tokens=False)
    assert encoder.decode(b"") == b""
    with pytest.raises(KeyError):
        encoder.decode(b"%d" % library.get_vocab_size())


def test_fingerprints_estimate_similarity(docs, rows):
    edited = weighted_fingerprints.edited_documents(docs)
    prints = weighted_fingerprints.fingerprints(edited).select("doc_id", weighted_fingerprints.likeness(F.col("text"), F.col("edited")).alias("near"))
    found, errors = by_id(edited.join(prints, "doc_id")), []
    for k, (i, text, *_) in enumerate(rows):
        text, following = text or "", rows[(k + 1) % len(rows)][1] or ""
        n = len(text) // 4
        assert found[i]["edited"] == text[:len(text) - n] + following[:n]
        a, b = Counter(WORDS.findall(text)), Counter(WORDS.findall(found[i]["edited"]))
        if len(a) > 50:
            errors.append(found[i]["near"] - (a & b).total() / (a | b).total())
    assert abs(np.mean(errors)) < 0.06


def test_fingerprints_of_texts_with_a_dominant_word(spark):
    """Made-up pairs that share one word, which makes up most of each text, and few others."""
    pairs = [(i, " ".join(["the"] * 300 + [f"a{i}x{j}" for j in range(60)]), " ".join(["the"] * 240 + [f"b{i}x{j}" for j in range(60)])) for i in range(40)]
    near = weighted_fingerprints.likeness(F.col("text"), F.col("edited"))
    found = weighted_fingerprints.fingerprints(spark.createDataFrame(pairs, "doc_id long, text string, edited string")).select(near).toPandas().iloc[:, 0]
    assert len(found) == 40 and abs(found.mean() - 240 / 420) < 0.2


def test_personal_data(spark):
    """All contact details and numbers here are made up."""
    texts = ["mail a.b@mail.example.com, call +1 (555) 010-9999", "ip 10.0.0.255 and 10.0.0.256", "card 4111 1111 1111 1111 or 4111 1111 1111 1112",
             None, "", "write to jo [at] example [dot] com", "a@b.c_d@e.f", "no data here, 12 of 345"] + ["reach us: x@example.org"] * 5
    found = by_id(personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    match = lambda i, column: [m["match"] for m in found[i][column]]
    assert match(0, "base_email") == ["a.b@mail.example.com"] and match(0, "base_phone") == ["+1 (555) 010-9999"]
    assert match(1, "base_ip") == ["10.0.0.255"] and match(2, "base_card") == ["4111 1111 1111 1111"]
    assert match(5, "base_email") == [] and match(5, "all_email") == ["jo [at] example [dot] com"]
    assert match(6, "base_email") == ["a@b.c", "_d@e.f"]
    assert not any(found[i][f"all_{k}"] for i in (3, 4, 7) for k in personal_data.KINDS)


def test_url_rules(spark):
    urls = ["http://A.Example.net/en/1", "https://example.com/de/?x", "http://x.org/fr/a", "http://net", "http://notexample.net/en/", None, "no url", "http://b.net?q/"]
    found = [tuple(r) for r in url_rules.judge_urls(spark.createDataFrame([(u, "clash") for u in urls], "url string, rule string"), url_rules.PAGE_RULES)
             .select("host", "path", "rule", "verdict").collect()]
    assert found == [("a.example.net", "/en/1", "example.net/en/", "allow"), ("example.com", "/de/", "example.com/de/", "block"), ("x.org", "/fr/a", "org/fr/", "allow"),
                     ("net", "", None, "allow"), ("notexample.net", "/en/", "net/", "block"), ("", "", None, "allow"), ("", "", None, "allow"), ("b.net", "", None, "allow")]


def test_quality_on_held_out_labels(spark, sf01):
    labels = spark.read.parquet(os.path.join(sf01, "labels.parquet")).filter("quality is not null")
    scored = quality.document_quality(spark, sf01).join(labels, "doc_id").filter("held_out").toPandas()
    assert (scored.predicted == scored.quality).mean() > 0.9 and scored.score.between(0, 1).all()


def test_quality_without_both_labels():
    model = quality.fit_quality(["a b", None], [1, 1])
    assert 0.9 < model.score(np.zeros((1, 2 * quality.DIMENSIONS + 2)))[0] <= 1
