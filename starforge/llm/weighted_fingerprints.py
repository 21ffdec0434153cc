"""Document fingerprints by consistent weighted sampling, in built-in functions only.

A document is a set of words weighted by how often they occur. Each word draws two gamma
variables and a uniform one from a hash. With them its weight w is rounded to one of a few
levels, and the word gets a value that is smaller the larger that level is. The word with the
smallest value is the sample. Both word and level are equal for two documents with a probability
of their generalised Jaccard similarity: the sum of the smaller weights over that of the larger.

This is done for each of SAMPLES samples, with every distinct word drawn anew from the hash of the
word and the sample's number. All samples make up the fingerprint, and the share of equal ones
estimates the similarity, whatever the weights.

Most draws are too large to be the smallest of a text, which a bound without logarithms shows. Only
the others are worked out and grouped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starforge.llm.words import cut_lineage, plain, read_documents
from starforge.operators.ordering import number_rows

SAMPLES = 64
_REACH = 30.0  # the smallest value of a text of n words is over _REACH / n with a probability of exp(-_REACH)
_VALUE_BITS = 25  # a sample's number and a digest of its value together fit an int


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _uniform(bits: Column) -> Column:
    """The low 32 bits as a number between 0 and 1, both excluded."""
    return (bits.bitwiseAND(F.lit(0xFFFFFFFF)) + 0.5) / float(2**32)


def _product(word: Column, sample: Column, number: int) -> Column:
    """Two uniform draws multiplied; the negative logarithm is a gamma variable of shape 2."""
    bits = F.xxhash64(word, sample, F.lit(number))
    return _uniform(bits) * _uniform(F.shiftrightunsigned(bits, 32))


def _offset(word: Column, sample: Column) -> Column:
    return _uniform(F.xxhash64(word, sample, F.lit(2)))


def _value(word: Column, sample: Column, log_weight: Column) -> Column:
    """The logarithm of a word's value in one sample; null without a weight."""
    rate, height, offset = -F.log(_product(word, sample, 0)), -F.log(_product(word, sample, 1)), _offset(word, sample)
    return F.log(height) - rate * (F.floor(log_weight / rate + offset) - offset + 1)


def _least(word: Column, sample: Column, single: Column) -> Column:
    """A lower bound of a word's value times its weight, by arithmetic alone.

    It takes -log(x) >= 4 / (1 + x) - 2, and x**s >= 1 / (1 + s * (1 / x - 1)) for s from 0 to 1. That
    power s is known before rounding only for ``single`` words, of weight 1; for others it is taken as 1.
    """
    power = F.when(single, 1 - _offset(word, sample)).otherwise(1.0)
    return (4 / (1 + _product(word, sample, 1)) - 2) / (1 + power * (1 / _product(word, sample, 0) - 1))


def _weighted_words(one: Column, other: Column) -> Column:
    """(word, one, other, share) for each distinct word of two texts.

    These are its hash, its count in either text (null for none), and the larger of its shares of their words.
    """
    def hashes(text: Column, mark: int) -> Column:
        words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
        return F.transform(words, lambda w: F.shiftleft(F.xxhash64(w), 1).bitwiseOR(F.lit(mark)))

    def counted(found: Column, n_one: Column, n_other: Column) -> Column:
        # Sorted, a word's hashes from the first text come right before those from the second.
        starts = F.filter(F.transform(found, lambda h, i: F.when((i == 0) | (F.get(found, i - 1) != h), i)), lambda i: i.isNotNull())

        def weights(at: Column) -> Column:
            def weight(i: Column, k: Column) -> Column:
                own, end, after = F.get(found, i), F.get(at, k + 1), F.get(at, k + 2)
                mark, second = own.bitwiseAND(F.lit(1)), F.get(found, end) == own.bitwiseOR(F.lit(1))
                in_one, in_other = F.when(mark == 0, end - i), F.when(mark == 1, end - i).when(second, after - end)
                return F.when((mark == 0) | (i == 0) | (F.get(found, i - 1) != own - 1), F.struct(
                    F.shiftright(own, 1).alias("word"), in_one.alias("one"), in_other.alias("other"),
                    F.greatest(in_one / n_one, in_other / n_other).alias("share")))

            return F.filter(F.transform(F.slice(at, 1, F.size(at) - 2), weight), lambda w: w.isNotNull())

        return _with(F.concat(starts, F.array(F.size(found), F.size(found))), weights)

    def both(texts: Column) -> Column:
        sizes = [F.greatest(F.size(texts[name]), F.lit(1)) for name in ("one", "other")]
        return _with(F.sort_array(F.concat(texts["one"], texts["other"])), lambda found: counted(found, *sizes))

    return _with(F.struct(hashes(one, 0).alias("one"), hashes(other, 1).alias("other")), both)


def fingerprints(rows: DataFrame, key: str = "doc_id", one: str = "text", other: str = "edited") -> DataFrame:
    """``rows`` with the fingerprints of two text columns in their place, one int per sample; without words an empty array.

    ``key`` must tell the rows apart; all further columns must be numbers, which Spark's fast hash
    aggregation can carry along. A word that both texts have is drawn once for both.
    """
    carried = [c for c in rows.columns if c not in (key, one, other)]
    words = rows.select(key, *carried, F.explode_outer(_weighted_words(F.col(one), F.col(other))).alias("__w"))
    word, number = F.col("word"), F.col("__sample")
    weighted = words.select(
        key, *carried, "__w.word", *(F.log(F.col(f"__w.{c}").cast("double")).alias(f"__{c}") for c in ("one", "other")),
        (F.greatest("__w.one", "__w.other") == 1).alias("__single"), (F.col("__w.share") * _REACH).alias("__reach"))
    draws = weighted.select("*", F.explode(F.array(*map(F.lit, range(SAMPLES)))).alias("__sample"))
    near = draws.filter(F.when(word.isNull(), number == 0).otherwise(_least(word, number, F.col("__single")) <= F.col("__reach")))
    smallest = near.groupBy(key, "__sample").agg(*(F.min(c).alias(c) for c in carried), *(
        F.min(_value(word, number, F.col(c))).alias(c) for c in ("__one", "__other")))

    def samples(value: Column) -> Column:
        digest = F.xxhash64(value).bitwiseAND(F.lit((1 << _VALUE_BITS) - 1))
        return F.sort_array(F.collect_list(F.when(value.isNotNull(), (F.shiftleft(number.cast("long"), _VALUE_BITS) + digest).cast("int"))))

    return smallest.groupBy(key).agg(*(F.min(c).alias(c) for c in carried), samples(F.col("__one")).alias(one), samples(F.col("__other")).alias(other))


def likeness(one: Column, other: Column) -> Column:
    """Share of equal samples: an estimate of the similarity. 1 for two empty fingerprints."""
    return F.when((F.size(one) == 0) & (F.size(other) == 0), 1.0).otherwise(F.size(F.array_intersect(one, other)) / SAMPLES)


def as_text(samples: Column) -> Column:
    """A fingerprint as hexadecimal text of eight digits per sample."""
    return F.array_join(F.transform(samples, lambda c: F.lpad(F.lower(F.hex(c)), 8, "0")), "")


def edited_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, next_id, text, edited): each text, and the same with its last quarter replaced.

    The last floor(n / 4) characters give way to as many from the start of the next document by
    id (all it has, if fewer); the last document is followed by the first. Ids must be unique and
    not null.
    """
    texts = plain(docs, id_col, text_col)
    lengths = texts.select("doc_id", F.floor(F.length("text") / 4).alias("quarter"))
    placed = number_rows(lengths, ["doc_id"], "place")
    total = placed.count()
    following = placed.select(F.col("doc_id").alias("next_id"), ((F.col("place") + total - 2) % max(total, 1) + 1).alias("place"))
    links = cut_lineage(placed.join(following, "place").select("doc_id", "next_id", "quarter"))
    heads = (texts.join(links.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("for_id"), "quarter"), "doc_id")
             .select(F.col("for_id").alias("doc_id"), F.left("text", F.col("quarter").cast("int")).alias("head")))
    edited = F.concat(F.left("text", (F.length("text") - F.col("quarter")).cast("int")), "head")
    return texts.join(links, "doc_id").join(heads, "doc_id").select("doc_id", "next_id", "text", edited.alias("edited"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and its edited text, and how like the edited and the next text they are."""
    rows = edited_documents(read_documents(spark, folder))
    digest = F.sha2("edited", 256)
    parts = [F.conv(F.substring(digest, at, 16), 16, -10).cast("long").alias(f"digest{at}") for at in range(1, 65, 16)]
    described = rows.select("doc_id", "next_id", F.length("text").cast("long").alias("n_chars"), *parts, "text", "edited")
    edited_sha256 = F.lower(F.concat(*(F.lpad(F.hex(f"digest{at}"), 16, "0") for at in range(1, 65, 16))))
    prints = cut_lineage(fingerprints(described).select("doc_id", "next_id", "n_chars", edited_sha256.alias("edited_sha256"),
                                                        F.col("text").alias("own"), F.col("edited").alias("changed")))
    following = prints.select(F.col("doc_id").alias("next_id"), F.col("own").alias("next"))
    return prints.join(following, "next_id").select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"), as_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"), likeness(F.col("own"), F.col("next")).alias("near_next"))
