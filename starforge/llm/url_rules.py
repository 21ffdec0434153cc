"""Allow and block rules for urls, looked up in a sorted array of digests.

The 64-bit xxhash digests of all rules lie sorted in one file, which Spark sends to every
executor and which is mapped into memory there, so its pages are shared between tasks. A url is
looked up under each of its domains and each path length that occurs in the rules; digests found
by binary search are confirmed against the stored rule text.
"""

from __future__ import annotations

import mmap
import os
from collections.abc import Iterable, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starforge.session import new_run_dir
from starforge.sources.tables import table_path

MAX_RULE_BYTES = 1 << 30  # the file is sent to every machine
#: (host, path, verdict)
PAGE_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of a url; both are empty for null or without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)).otherwise("")
    pattern = r"^([^/?#]*)([^?#]*)"
    return F.translate(F.regexp_extract(rest, pattern, 1), _UPPER, _LOWER), F.regexp_extract(rest, pattern, 2)


class RuleFile:
    """A memory-mapped rule file: lengths, then sorted digests, text offsets, path lengths and rule texts."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as file:
            data = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        n, lengths = (int(x) for x in np.frombuffer(data, np.int64, 2))
        self.path_lengths = np.frombuffer(data, np.int64, lengths, 16).tolist()
        self.digests = np.frombuffer(data, np.uint64, n, 16 + 8 * lengths)
        self.offsets = np.frombuffer(data, np.int64, n + 1, 16 + 8 * (lengths + n))
        self.texts = memoryview(data)[16 + 8 * (lengths + 2 * n + 1):]

    @staticmethod
    def pack(rules: Iterable[tuple[str, str, str]]) -> bytes:
        """The contents of a rule file. Of two rules for the same host and path, one that blocks wins."""
        verdicts: dict[str, str] = {}
        for host, start, verdict in rules:
            rule = host.translate(str.maketrans(_UPPER, _LOWER)) + start
            verdicts[rule] = verdict if verdicts.get(rule) != "block" else "block"
        lengths = sorted({len(r) - r.index("/") if "/" in r else 0 for r in verdicts})
        rows = sorted((xxhash.xxh64_intdigest(r.encode()), v[0].encode() + r.encode()) for r, v in verdicts.items())
        offsets = np.cumsum([0, *(len(t) for _, t in rows)], dtype=np.int64)
        if offsets[-1] > MAX_RULE_BYTES:
            raise ValueError(f"the rules take {offsets[-1]} bytes; at most {MAX_RULE_BYTES} are sent to every machine")
        head = np.array([len(rows), len(lengths), *lengths], np.int64).tobytes() + np.array([d for d, _ in rows], np.uint64).tobytes()
        return head + offsets.tobytes() + b"".join(t for _, t in rows)

    def match(self, hosts: Sequence[str], paths: Sequence[str]) -> tuple[list[str | None], list[str | None]]:
        """The longest rule that fits each url, and its verdict."""
        keys, owners = [], []
        for i, (host, path) in enumerate(zip(hosts, paths)):
            at = 0
            while host and at >= 0:
                domain = host[at:]
                for n in self.path_lengths:
                    if n <= len(path):
                        keys.append((domain + path[:n]).encode())
                        owners.append(i)
                at = host.find(".", at) + 1 or -1
        rules: list[str | None] = [None] * len(hosts)
        verdicts: list[str | None] = [None] * len(hosts)
        if not keys or not len(self.digests):
            return rules, verdicts
        digests = np.fromiter(map(xxhash.xxh64_intdigest, keys), np.uint64, len(keys))
        first = np.searchsorted(self.digests, digests)
        hits = np.flatnonzero(self.digests[np.minimum(first, len(self.digests) - 1)] == digests)
        for i in hits.tolist():
            row = int(first[i])
            while row < len(self.digests) and self.digests[row] == digests[i]:
                text = bytes(self.texts[self.offsets[row]:self.offsets[row + 1]])
                if text[1:] == keys[i]:
                    rule, known = keys[i].decode(), rules[owners[i]]
                    if known is None or len(rule) > len(known):
                        rules[owners[i]], verdicts[owners[i]] = rule, "block" if text[:1] == b"b" else "allow"
                row += 1
        return rules, verdicts


@lru_cache(4)
def _opened(name: str) -> RuleFile:
    return RuleFile(SparkFiles.get(name))


def _share(spark: SparkSession, data: bytes) -> str:
    """Write ``data`` to the shared folder and have every executor, also a later one, fetch the file."""
    sc = spark.sparkContext
    folder = new_run_dir(spark, "url-rules")
    target = sc._jvm.org.apache.hadoop.fs.Path(f"{folder}/{os.path.basename(folder)}.bin")
    out = target.getFileSystem(sc._jsc.hadoopConfiguration()).create(target)
    out.write(bytearray(data))
    out.close()
    sc.addFile(target.toString())
    return target.getName()


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]], url_col: str = "url", otherwise: str = "allow") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    A rule (host, path, verdict) fits its host and all subdomains where the url's path starts
    with the rule's path. The longest rule wins; without one, ``rule`` is null and ``verdict``
    is ``otherwise``.
    """
    name = _share(pages.sparkSession, RuleFile.pack(rules))

    @F.pandas_udf("rule string, verdict string")
    def judged(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        rules, verdicts = _opened(name).match(hosts.tolist(), paths.tolist())
        return pd.DataFrame({"rule": pd.Series(rules, dtype=object), "verdict": pd.Series([v or otherwise for v in verdicts], dtype=object)})

    host, start = host_and_path(F.col(url_col))
    added = ("host", "path", "rule", "verdict")
    rest = [c for c in pages.columns if c not in added]
    return (pages.select(*rest, host.alias("host"), start.alias("path"))
            .withColumn("__judged", judged("host", "path")).select(*rest, "host", "path", "__judged.rule", "__judged.verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on the url of every row of the ``pages`` table."""
    pages = spark.read.parquet(table_path(folder, "pages")).select("page_id", "url")
    return judge_urls(pages, PAGE_RULES).select("page_id", "host", "path", "rule", "verdict")
