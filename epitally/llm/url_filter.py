"""Allow and block rules for URLs, looked up in a sorted array of 64-bit hashes.

A rule is a host and the start of a path, such as ``example.net/en/``; it covers the
host and all its subdomains.  The rules' xxhash64 keys lie sorted in one file that
every executor fetches once and maps into memory, so its Python workers share the
pages.  Each URL is turned into the few keys that could match it, a batch of keys is
probed with one binary search, and a hit counts only if the stored rule is the same
string.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from epitally.llm.common import shared_path
from epitally.sources.tables import table_path

RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
VERDICTS = ("allow", "block")


@dataclass(frozen=True)
class RuleFiles:
    """Names of the distributed files, and the path lengths that occur in the rules."""
    keys: str
    strings: str
    path_lengths: tuple[int, ...]


def write_rules(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> RuleFiles:
    """Sort the rules by hash and hand their files to every executor.

    The list must fit the driver's memory and each executor's disk (a hundred million
    rules take about 5 GB).  A rule named twice keeps its last verdict.
    """
    by_rule = {rule: verdict for rule, verdict in rules}
    entries = sorted((xxhash.xxh64_intdigest(rule), rule, VERDICTS.index(v)) for rule, v in by_rule.items())
    stored = [rule.encode() for _, rule, _ in entries]
    table = np.zeros(len(entries), dtype=[("key", "<u8"), ("end", "<i8"), ("verdict", "<i8")])
    table["key"] = [key for key, _, _ in entries]
    table["end"] = np.cumsum([len(s) for s in stored])
    table["verdict"] = [v for _, _, v in entries]
    folder = shared_path(spark, "url-rules")
    tag = os.path.basename(folder)
    names = []
    for suffix, content in (("keys", table.tobytes()), ("strings", b"".join(stored))):
        path = f"{folder}/{tag}.{suffix}"
        _write_bytes(spark, path, content)
        spark.sparkContext.addFile(path)
        names.append(os.path.basename(path))
    lengths = tuple(sorted({len(rule) - rule.index("/") for rule in by_rule}))
    return RuleFiles(names[0], names[1], lengths)


def _write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target)
    try:
        for start in range(0, len(content), 1 << 24):
            out.write(content[start:start + (1 << 24)])
    finally:
        out.close()


@functools.lru_cache(maxsize=4)
def _mapped(files: RuleFiles) -> tuple[np.ndarray, np.ndarray]:
    """The sorted rule table and the rules' text, mapped from the executor's copy."""
    maps = []
    for name, kind in ((files.keys, [("key", "<u8"), ("end", "<i8"), ("verdict", "<i8")]), (files.strings, "u1")):
        path = SparkFiles.get(name)
        maps.append(np.memmap(path, dtype=kind, mode="r") if os.path.getsize(path) else np.zeros(0, kind))
    return maps[0], maps[1]


_PARTS = re.compile(r"://([^/?#]*)([^?#]*)", re.DOTALL)
_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def host_and_path(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    found = _PARTS.search(url or "")
    return (found[1].translate(_LOWER), found[2]) if found else ("", "")


def candidate_rules(host: str, path: str, path_lengths: tuple[int, ...]) -> list[str]:
    """Every rule text that would cover this URL, the longest first (then the longer host)."""
    if not host:
        return []
    starts = [0, *(i + 1 for i, char in enumerate(host) if char == ".")]
    found = [(len(host) - start + n, len(host) - start, host[start:] + path[:n])
             for start in starts if start < len(host) for n in path_lengths if n <= len(path)]
    return [rule for _, _, rule in sorted(found, reverse=True)]


def find_rules(probes: list[str], files: RuleFiles) -> np.ndarray:
    """Index of each probe in the rule table, or -1; equal hashes are told apart by the stored text."""
    table, strings = _mapped(files)
    texts = [probe.encode() for probe in probes]
    keys = np.fromiter((xxhash.xxh64_intdigest(t) for t in texts), np.uint64, len(texts))
    at = np.searchsorted(table["key"], keys)
    found = np.full(len(texts), -1)
    hits = np.flatnonzero(at < len(table))
    for i in hits[table["key"][at[hits]] == keys[hits]]:
        k = at[i]
        while k < len(table) and table["key"][k] == keys[i]:
            start = table["end"][k - 1] if k else 0
            if strings[start:table["end"][k]].tobytes() == texts[i]:
                found[i] = k
                break
            k += 1
    return found


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], default: str = "allow") -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL.

    Reads ``page_id`` and ``url``; other columns are ignored and every row, repeated
    ones too, gives one result.  The longest covering rule decides.  Without one, and
    for a null or malformed URL, ``rule`` is null and the verdict is ``default``.
    """
    files = write_rules(pages.sparkSession, rules)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            split = [host_and_path(url) for url in batch["url"]]
            options = [candidate_rules(host, path, files.path_lengths) for host, path in split]
            probes = [rule for rules_of_url in options for rule in rules_of_url]
            found = find_rules(probes, files)
            verdicts = _mapped(files)[0]["verdict"]
            rule, verdict, start = [], [], 0
            for rules_of_url in options:
                hits = np.flatnonzero(found[start:start + len(rules_of_url)] >= 0)
                rule.append(rules_of_url[hits[0]] if len(hits) else None)
                verdict.append(VERDICTS[verdicts[found[start + hits[0]]]] if len(hits) else default)
                start += len(rules_of_url)
            yield pd.DataFrame({"page_id": batch["page_id"], "host": [h for h, _ in split],
                                "path": [p for _, p in split], "rule": rule, "verdict": verdict})

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url").mapInPandas(
        judge, f"page_id {kind}, host string, path string, rule string, verdict string")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by the standing host and path rules."""
    return judge_urls(spark.read.parquet(table_path(tables_dir, "pages")), RULES)
