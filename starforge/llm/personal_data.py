"""Personal data in texts: strict patterns, and weakly supervised spans for other spellings.

Strict patterns find emails, ip addresses, payment cards and phone numbers. Looser patterns find
candidates that are spelt in other ways, such as ``name [at] host [dot] com`` or a phone number
without a country code. Labelers vote on every match: its pattern, a gazetteer of domain endings
and number ranges, the words before it, and its checksum. Expectation-maximisation over the
counts of vote combinations estimates how reliable each labeler is and how likely a combination
is personal data. A span classifier is fitted to those estimates, and candidates that it accepts
are added. All work on texts and spans is done by built-in functions; only the counts of vote
combinations, whose number is fixed, reach the session's own process.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starforge.llm.words import cut_lineage, plain, read_documents

KINDS = ("email", "ip", "card", "phone")
#: Possessive where no shorter match could succeed, so long runs need no stack.
STRICT = {
    "email": r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_AT, _DOT = r"\x20?(?:\[at\]|\(at\)|\{at\})\x20?", r"\x20?(?:\.|\[dot\]|\(dot\)|\{dot\})\x20?"
LOOSE = {
    "email": rf"(?i)\b[a-z0-9._%+-]{{1,64}}{_AT}[a-z0-9-]{{1,63}}(?:{_DOT}[a-z0-9-]{{1,63}}){{1,8}}",
    "ip": r"(?<![0-9.])[0-9]{1,3}(?:(?:\[\.\]|\(\.\)|\[dot\])[0-9]{1,3}){3}(?![0-9.])",
    "card": r"(?<![0-9.])[0-9]{4}(?:[./_][0-9]{4}){3}(?![0-9.])",
    "phone": r"(?<![0-9+().-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9.-])",
}
#: What a text must hold before its patterns are tried.
_HINTS = {
    "email": (r"@", r"(?i)[\[({]at[\])}]"), "ip": (r"[0-9]\.[0-9]", r"[0-9][\[(](?:\.|dot)[\])]"),
    "card": (r"[0-9](?:[\x20-]?[0-9]){12}", r"[0-9]{4}[./_][0-9]{4}"), "phone": (r"\+[0-9]", r"[0-9]{3}[\x20.-][0-9]{4}"),
}
#: Domain endings, card issuer digits and number beginnings that are common for each kind.
_GAZETTEER = {"email": r"(?i)(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$", "ip": r"^(?!0)[0-9]", "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6)", "phone": r"^[(+]?[1-9]"}
_CUES = {"email": "mail|contact|write|reach", "ip": r"\bip\b|address|host|server|login", "card": "card|visa|master|payment|paid|credit", "phone": "phone|call|tel|mobile|fax|dial|contact"}
LABELERS = ("pattern", "gazetteer", "context", "check")
_BEFORE = 40


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    return F.transform(F.array(value), use)[0]


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: _with(
        d.cast("int") * (i % 2 + 1), lambda v: F.when(v > 9, v - 9).otherwise(v)))
    return F.aggregate(values, F.lit(0), lambda total, v: total + F.coalesce(v, F.lit(0))) % 10 == 0


def is_valid(kind: str, match: Column) -> Column:
    """What a match of the strict pattern must fulfil."""
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        parts = F.transform(F.split(match, r"\."), lambda p: F.regexp_replace(p, "^0+", ""))
        return F.forall(parts, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))
    count = F.length(_digits(match))
    return count.between(13, 19) & luhn(_digits(match)) if kind == "card" else count.between(9, 15)


def matches(text: Column, pattern: str, hint: str) -> Column:
    """All matches from left to right as an array of (start, end, match), counted in characters."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    kind = "array<struct<start:int,end:int,match:string>>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("found"))

    def add(state: Column, part: Column) -> Column:
        at = state["at"] + F.length(part["gap"])
        end = at + F.coalesce(F.length(part["match"]), F.lit(0))
        one = F.array(F.struct(at.alias("start"), end.alias("end"), part["match"].alias("match"))).cast(kind)
        return F.struct(end.alias("at"), F.concat(state["found"], one).alias("found"))

    found = F.filter(F.aggregate(parts, start, add, lambda state: state["found"]), lambda m: m["match"].isNotNull())
    return F.when(text.rlike(hint), found).otherwise(F.array().cast(kind))


def valid_matches(text: Column, kind: str) -> Column:
    """The strict matches of a kind that pass its checks."""
    return F.filter(matches(text, STRICT[kind], _HINTS[kind][0]), lambda m: is_valid(kind, m["match"]))


def votes(kind: str, match: Column, before: Column, strict: Column) -> Column:
    """One vote of 0 or 1 from each of LABELERS."""
    plain_text = F.regexp_replace(match, r"(?i)\x20?[\[({](?:dot|\.)[\])}]\x20?", ".")
    check = F.lit(True) if kind == "email" else is_valid(kind, plain_text) if kind != "phone" else F.length(_digits(match)).between(9, 15)
    ballots = (strict, plain_text.rlike(_GAZETTEER[kind]), before.rlike(f"(?i)(?:{_CUES[kind]})"), check)
    return F.concat(*(F.when(b, "1").otherwise("0") for b in ballots))


def estimate_reliability(counts: Mapping[str, int], steps: int = 50) -> dict[str, float]:
    """How likely each combination of votes is personal data, by expectation-maximisation.

    Labelers are taken as independent given the truth. Estimates start from the share of votes in
    favour, and each labeler's rates are smoothed by one vote either way.
    """
    belief = {votes: (votes.count("1") + 0.5) / (len(votes) + 1) for votes in counts}
    for _ in range(steps):
        total, real = sum(counts.values()), sum(n * belief[v] for v, n in counts.items())
        prior = (real + 1) / (total + 2)
        hit = [(sum(n * belief[v] for v, n in counts.items() if v[i] == "1") + 1) / (real + 2) for i in range(len(LABELERS))]
        false = [(sum(n * (1 - belief[v]) for v, n in counts.items() if v[i] == "1") + 1) / (total - real + 2) for i in range(len(LABELERS))]
        for v in belief:
            odds = math.log(prior / (1 - prior)) + sum(math.log(h / f if b == "1" else (1 - h) / (1 - f)) for b, h, f in zip(v, hit, false))
            belief[v] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return belief


def fit_span_classifier(counts: Mapping[str, int], belief: Mapping[str, float], steps: int = 300) -> list[float]:
    """Logistic weights (the constant last) that reproduce the estimated labels from the labelers' votes, without the pattern's own vote.

    The pattern separates strict matches from candidates, so its weight would decide every candidate alike.
    """
    weights, total = [0.0] * len(LABELERS), max(1, sum(counts.values()))
    rows = [([float(b) for b in v[1:]] + [1.0], n / total, belief[v]) for v, n in counts.items()]
    for _ in range(steps):
        slopes = [0.0] * len(weights)
        for x, n, label in rows:
            error = 1 / (1 + math.exp(-sum(w * a for w, a in zip(weights, x)))) - label
            slopes = [s + n * error * a for s, a in zip(slopes, x)]
        weights = [w - 2 * (s + 1e-3 * w) for w, s in zip(weights, slopes)]
    return weights


def find_personal_data(docs: DataFrame, threshold: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, base_<kind>, all_<kind>) for every document, each an array of (start, end, match) by start.

    ``base`` spans are the leftmost strict matches of each kind that pass its checks. ``all`` has
    those and the accepted candidates that overlap none of them. Positions count characters from
    0 and exclude the end. Null and empty texts have no spans.
    """
    texts = plain(docs, id_col, text_col)
    text = F.col("text")
    shape = "array<struct<start:int,end:int,match:string,votes:string>>"

    def judged(kind: str, found: Column, strict: Column) -> Column:
        before = lambda m: F.substring(text, F.greatest(F.lit(1), m["start"] - _BEFORE + 1), F.least(F.lit(_BEFORE), m["start"]))
        return F.transform(found, lambda m: F.struct(m["start"], m["end"], m["match"], votes(kind, m["match"], before(m), strict).alias("votes"))).cast(shape)

    columns = []
    for kind in KINDS:
        base = valid_matches(text, kind)
        columns += [judged(kind, base, F.lit(True)).alias(f"base_{kind}"), judged(kind, matches(text, LOOSE[kind], _HINTS[kind][1]), F.lit(False)).alias(f"loose_{kind}")]
    rows = cut_lineage(texts.select("doc_id", *columns))

    result = ["doc_id"]
    ballots = [F.transform(F.concat(f"base_{kind}", f"loose_{kind}"), lambda m: F.concat(F.lit(f"{kind} "), m["votes"])) for kind in KINDS]
    tallies = rows.select(F.explode(F.concat(*ballots)).alias("ballot")).groupBy("ballot").count().collect()  # 4 * 2**4 rows at most
    for kind in KINDS:
        counts = {r["ballot"].split()[1]: r["count"] for r in tallies if r["ballot"].split()[0] == kind}
        *weights, constant = fit_span_classifier(counts, estimate_reliability(counts))

        def accepted(m: Column, base: Column) -> Column:
            score = sum((F.substring(m["votes"], i + 2, 1).cast("double") * w for i, w in enumerate(weights)), F.lit(constant))
            apart = F.forall(base, lambda b: (b["end"] <= m["start"]) | (b["start"] >= m["end"]))
            return (score >= math.log(threshold / (1 - threshold))) & apart

        base, loose = F.col(f"base_{kind}"), F.col(f"loose_{kind}")
        result += [base, F.array_sort(F.concat(base, F.filter(loose, lambda m: accepted(m, base)))).alias(f"all_{kind}")]
    return rows.select(*result)


def spans_text(prefix: str) -> Column:
    """All spans as ``kind:start:end``, joined by commas, by kind and start."""
    def named(kind: str) -> Column:
        return F.transform(f"{prefix}_{kind}", lambda m: F.concat_ws(":", F.lit(kind), m["start"], m["end"]))

    return F.array_join(F.concat(*map(named, KINDS)), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: strict matches as counts and a digest, and all spans."""
    found = find_personal_data(read_documents(spark, folder))
    return found.select("doc_id", *(F.size(f"base_{k}").cast("long").alias(f"n_{k}") for k in KINDS),
                        F.sha2(spans_text("base"), 256).alias("base_sha256"), spans_text("all").alias("spans"))
