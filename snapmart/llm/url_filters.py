"""Allow and block lists for URLs, looked up in a sorted array of digests.

A rule names a host and the start of a path. It fits all URLs of that host
and its subdomains whose path starts so, and the longest rule that fits
decides. Lists of this kind run to millions of rules. They are therefore
kept as one file: the rules' 64-bit digests in ascending order, then their
texts. Spark hands the file to every machine once and the tasks map it into
memory, so that all of them share the parts in use and none holds the list.

A URL fits a rule exactly if the end of its host and the start of its path
are the rule's text. So for each number of host labels and length of path
that rules have, one such text is cut out of the URL, and the digests of a
whole batch are found by binary search. Where a digest is found, the stored
text is compared, since two texts may have the same digest.

A null URL and one without ``://`` have an empty host and path, and no rule
fits them. Repeated rows are judged alike. Rules without a host or with a
path that doesn't start with ``/`` fit nothing; an empty path fits all
paths. If a rule is listed as both, it blocks. Of two rules of equal length
the one with the longer host decides.
"""

from __future__ import annotations

import os
import string
import tempfile
import uuid
from collections.abc import Iterable
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str


class RuleFile(NamedTuple):
    """A rule list that Spark has handed out: its name, size, and the shapes (host labels, path length) of its rules."""

    name: str
    rules: int
    shapes: list[tuple[int, int]]


class RuleArray(NamedTuple):
    digests: np.ndarray
    starts: np.ndarray
    blocks: np.ndarray
    texts: np.ndarray

    def text(self, at: int) -> bytes:
        return self.texts[self.starts[at] : self.starts[at + 1]].tobytes()


def host_of(url: str = "url") -> Column:
    host = F.coalesce(F.regexp_extract(url, HOST_AND_PATH, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: str = "url") -> Column:
    return F.coalesce(F.regexp_extract(url, HOST_AND_PATH, 2), F.lit(""))


def publish_rules(spark: SparkSession, rules: Iterable[Rule]) -> RuleFile:
    """Write the rules as a sorted digest array and hand the file to every machine of the cluster."""
    blocked: dict[bytes, bool] = {}
    shapes = set()
    for host, path, verdict in rules:
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule either allows or blocks: {verdict!r}")
        if host and path[:1] in ("", "/"):
            text = (host.translate(LOWER) + path).encode()
            blocked[text] = blocked.get(text, False) or verdict == BLOCK
            shapes.add((host.count(".") + 1, len(path)))
    texts = sorted(blocked, key=xxh64_intdigest)
    ends = np.cumsum([0, *map(len, texts)])
    name = f"url-rules-{uuid.uuid4().hex}"
    path = os.path.join(tempfile.mkdtemp(prefix="snapmart-rules-"), name)
    with open(path, "wb") as out:
        out.write(np.array([xxh64_intdigest(t) for t in texts], "<u8").tobytes())
        out.write(ends.astype("<u8").tobytes())
        out.write(np.array([blocked[t] for t in texts], "u1").tobytes())
        out.write(b"".join(texts))
    spark.sparkContext.addFile(path)
    return RuleFile(name, len(texts), sorted(shapes))


@lru_cache(maxsize=4)
def opened(name: str, rules: int) -> RuleArray:
    """The rule list as this machine holds it, mapped into memory."""
    data = np.memmap(SparkFiles.get(name), "u1", "r")
    digests, starts, blocks, texts = np.split(data, np.cumsum([8 * rules, 8 * rules + 8, rules]))
    return RuleArray(digests.view("<u8"), starts.view("<u8"), blocks, texts)


def longest_rules(rules: RuleArray, shapes: list[tuple[int, int]], hosts: list[str], paths: list[str]) -> list[int]:
    """For each URL the place of the longest rule that fits it, or -1."""
    best = [(0, 0, -1)] * len(hosts)
    labels = [h.split(".") for h in hosts]
    for count, length in shapes:
        at = [i for i, parts in enumerate(labels) if len(parts) >= count and len(paths[i]) >= length]
        ends = [".".join(labels[i][-count:]) for i in at]
        texts = [(end + paths[i][:length]).encode() for i, end in zip(at, ends)]
        digests = np.array([xxh64_intdigest(t) for t in texts], "u8")
        places = np.searchsorted(rules.digests, digests)
        for j in np.flatnonzero(places < len(rules.digests)):
            place = int(places[j])
            while place < len(rules.digests) and rules.digests[place] == digests[j]:
                if rules.text(place) == texts[j]:
                    best[at[j]] = max(best[at[j]], (len(ends[j]) + length, len(ends[j]), place))
                place += 1
    return [place for _, _, place in best]


def rule_verdict(rule_file: RuleFile, default: str):
    """A column function of host and path: the ``rule`` that decides (null for none) and the ``verdict``."""
    kind = pa.struct([("rule", pa.string()), ("verdict", pa.string())])

    def judge(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        rules = opened(rule_file.name, rule_file.rules) if rule_file.rules else None
        places = longest_rules(rules, rule_file.shapes, hosts.to_pylist(), paths.to_pylist()) if rules else [-1] * len(hosts)
        return pa.array(
            [
                {"rule": rules.text(p).decode(), "verdict": BLOCK if rules.blocks[p] else ALLOW}
                if p >= 0
                else {"rule": None, "verdict": default}
                for p in places
            ],
            kind,
        )

    return F.arrow_udf(judge, "rule string, verdict string")


def judged_urls(pages: DataFrame, rules: Iterable[Rule], url_column: str = "url", default: str = ALLOW) -> DataFrame:
    """``row`` (all input columns), ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    A URL that no rule fits gets the ``default`` verdict and no rule.
    """
    verdict = rule_verdict(publish_rules(pages.sparkSession, rules), default)
    parts = pages.select(F.struct("*").alias("row"), host_of(url_column).alias("host"), path_of(url_column).alias("path"))
    return parts.withColumn("found", verdict("host", "path")).select("row", "host", "path", "found.*")


def allowed_pages(pages: DataFrame, rules: Iterable[Rule], url_column: str = "url") -> DataFrame:
    """The pages whose URL isn't blocked, with all their columns."""
    return judged_urls(pages, rules, url_column).filter(F.col("verdict") == ALLOW).select("row.*")


def url_report(pages: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Host, path, rule and verdict of every page."""
    return judged_urls(pages.select("page_id", "url"), rules).select(
        F.col("row.page_id").alias("page_id"), "host", "path", "rule", "verdict"
    )
