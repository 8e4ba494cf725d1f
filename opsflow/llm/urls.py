"""Allow or block urls by rules for hosts and paths.

The rules' strings are kept in a sorted array of 64-bit digests. Every task maps the array into memory, looks
candidate strings up by binary search and confirms a hit on the stored string, so equal digests do no harm.
"""

from __future__ import annotations

import atexit
import os
import shutil
import tempfile
import uuid
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsflow.session import ship_by_value

ship_by_value(__name__)

ALLOW, BLOCK = "allow", "block"
# Larger rule lists are joined by a shuffle instead of being sent to every task.
MAX_INDEX_BYTES = 256_000_000
RULE_OVERHEAD = 32
LOWER = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark, hash or the end, A to Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), *LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark, hash or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


@dataclass(frozen=True)
class RuleIndex:
    """Names of the files that hold the index on every executor, and the shapes of its rules."""

    name: str
    shapes: tuple[tuple[int, int], ...]  # (labels in the host, characters in the path)


def write_index(spark: SparkSession, rules: list[tuple[str, str, str]]) -> RuleIndex:
    """Sort the rules by digest and send digests, string bounds and strings to the executors as files."""
    texts = [(host + path).encode() for host, path, _ in rules]
    digests = np.array([xxhash.xxh64_intdigest(t) for t in texts], dtype=np.uint64)
    order = np.argsort(digests, kind="stable")
    ends = np.cumsum([0, *(len(texts[i]) for i in order)])
    blocked = np.array([rules[i][2] == BLOCK for i in order], dtype=np.int64)
    name = f"url-rules-{uuid.uuid4().hex}"
    # Spark serves the files from here to the executors for as long as the session lasts.
    folder = tempfile.mkdtemp(prefix="url-rules-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    parts = {"digests": digests[order], "bounds": np.stack([ends[:-1], ends[1:], blocked], axis=1), "strings": np.frombuffer(b"".join(texts[i] for i in order), np.uint8)}
    for part, values in parts.items():
        np.save(os.path.join(folder, f"{name}-{part}.npy"), values)
        spark.sparkContext.addFile(os.path.join(folder, f"{name}-{part}.npy"))
    shapes = {(host.count(".") + 1, len(path)) for host, path, _ in rules}
    return RuleIndex(name, tuple(sorted(shapes)))


def _probe(texts: list[bytes], digests: np.ndarray, bounds: np.ndarray, strings: np.ndarray) -> np.ndarray:
    """Place in the index of each string, or -1."""
    wanted = np.array([xxhash.xxh64_intdigest(t) for t in texts], dtype=np.uint64)
    place = np.searchsorted(digests, wanted)
    out = np.full(len(texts), -1)
    for i in np.flatnonzero(digests[np.minimum(place, len(digests) - 1)] == wanted):
        at = place[i]
        while at < len(digests) and digests[at] == wanted[i]:
            if strings[bounds[at, 0] : bounds[at, 1]].tobytes() == texts[i]:
                out[i] = at
                break
            at += 1
    return out


def _match(hosts: pd.Series, paths: pd.Series, index: RuleIndex, default: str) -> pd.DataFrame:
    digests, bounds, strings = (np.load(SparkFiles.get(f"{index.name}-{part}.npy"), mmap_mode="r") for part in ("digests", "bounds", "strings"))
    rule, verdict, best = [None] * len(hosts), [default] * len(hosts), [(0, 0)] * len(hosts)
    labels = [host.split(".") for host in hosts]
    for n_labels, n_path in index.shapes:
        rows = [i for i, path in enumerate(paths) if len(labels[i]) >= n_labels and len(path) >= n_path]
        if not rows:
            continue
        ends = [".".join(labels[i][-n_labels:]) for i in rows]
        texts = [end + paths.iloc[i][:n_path] for i, end in zip(rows, ends, strict=True)]
        for i, end, text, at in zip(rows, ends, texts, _probe([t.encode() for t in texts], digests, bounds, strings), strict=True):
            if at >= 0 and (len(text), len(end)) > best[i]:
                rule[i], best[i] = text, (len(text), len(end))
                verdict[i] = BLOCK if bounds[at, 2] else ALLOW
    return pd.DataFrame({"rule": rule, "verdict": verdict})


def _join_rules(urls: DataFrame, rules: DataFrame, default: str) -> DataFrame:
    """The same verdicts by a shuffle join, for rule lists too large to send to every task."""
    shapes = rules.select(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("chars")).distinct().agg(F.collect_set(F.struct("labels", "chars"))).first()[0]
    sites = urls.select("host", "path").distinct()
    ends = F.array(*[F.struct(F.lit(s["labels"]).alias("labels"), F.lit(s["chars"]).alias("chars")) for s in shapes])
    tries = sites.select("host", "path", F.explode(ends).alias("s")).where((F.size(F.split("host", r"\.")) >= F.col("s.labels")) & (F.length("path") >= F.col("s.chars")))
    tries = tries.select("host", "path", F.expr("substring_index(host, '.', -s.labels)").alias("end"), F.expr("left(path, s.chars)").alias("start"))
    hits = tries.join(rules.select(F.col("host").alias("end"), F.col("path").alias("start"), F.col("verdict").alias("says")), ["end", "start"])
    text = F.concat("end", "start")
    found = hits.groupBy(F.col("host").alias("h"), F.col("path").alias("p")).agg(F.max(F.struct(F.length(text), F.length("end"), text.alias("rule"), "says")).alias("hit"))
    joined = urls.join(found, (F.col("host") == F.col("h")) & (F.col("path") == F.col("p")), "left")
    return joined.select("doc", "host", "path", F.col("hit.rule").alias("rule"), F.coalesce("hit.says", F.lit(default)).alias("verdict"))


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = ALLOW, max_index_bytes: int = MAX_INDEX_BYTES) -> DataFrame:
    """Rows (doc, host, path, rule, verdict): each page as a struct, and what the rules say about its url.

    ``rules`` has a host, a path and the verdict allow or block. A rule fits its host and all subdomains if the
    url's path starts with its path; the longest fitting rule wins, then the one with the longer host. Without
    a fitting rule the verdict is ``default``. A null url, or one without ``://``, has an empty host and path.
    A host and path ruled on twice is blocked if any of its rules blocks.
    """
    urls = pages.select(F.struct("*").alias("doc"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    rules = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    size = rules.agg(F.coalesce(F.sum(F.octet_length("host") + F.octet_length("path") + RULE_OVERHEAD), F.lit(0))).first()[0]
    if size > max_index_bytes:
        return _join_rules(urls, rules, default)
    if size == 0:
        return urls.select("doc", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    index = write_index(pages.sparkSession, [tuple(r) for r in rules.select("host", "path", "verdict").collect()])
    match = F.pandas_udf(lambda host, path: _match(host, path, index, default), "rule string, verdict string")
    judged = urls.withColumn("found", match("host", "path"))
    return judged.select("doc", "host", "path", "found.rule", "found.verdict")
