"""Judge web addresses by rules and, where none fits, by two character language models.

Addresses that a rule allows and those that one blocks each train a model:
Markov chains of every order up to `order`, where a context seen often speaks
for itself and a rare one leans on the next shorter context.  An address that no
rule fits is blocked if the model of blocked ones explains it better, by a
margin per character that is calibrated on ruled addresses of sites kept out of
training.

Counts come from all addresses and are exact for every context, whatever the size
of the table.  What is broadcast has one entry for each distinct context of the
ruled addresses, about 50 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeport.llm.text_arrays import blocks, map_text, mix, small_batches

#: The rules of the page filter: host, start of the path, verdict.
PAGE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def with_host_and_path(df: DataFrame, url: str = "url") -> DataFrame:
    """df with `host` (A-Z lower-cased) and `path`; both are empty for a null or an address without `://`."""
    part = F.regexp_extract(F.col(url), r"(?s)^.*?://([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract(F.col(url), r"(?s)^.*?://([^/?#]*)([^?#]*)", 2)
    lower = F.translate(part, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return df.withColumns({"host": F.coalesce(lower, F.lit("")), "path": F.coalesce(path, F.lit(""))})


def fitting_rule(rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits `host` and `path`, as a struct of `rule` and `verdict`; null if none does."""
    fits = []
    for host, path, verdict in sorted(rules, key=lambda r: (-len(r[0] + r[1]), r)):
        inside = (F.col("host") == host) | F.col("host").endswith("." + host)
        fits.append(F.when(inside & F.col("path").startswith(path), F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits)


def own_labels(rules: list[tuple[str, str, str]]) -> Column:
    """The labels of `host` without the top-level domain and those that rules name."""
    names = sorted({label for host, _, _ in rules for label in host.split(".")})
    labels = F.split("host", r"\.")
    return F.filter(F.slice(labels, 1, F.size(labels) - 1), lambda x: ~x.isin(names))


def unruled_part(rules: list[tuple[str, str, str]], url: str) -> Column:
    """The address without what rules go by, from its text and its `host` and `path`.

    Models that saw it would only learn the rules again, and block whatever
    resembles a blocked rule's host or folder.  Beside host labels, as many
    leading folders are left out as rules name.  An address without `://` stays
    whole.
    """
    depth = max([len(path.strip("/").split("/")) for _, path, _ in rules if path.strip("/")], default=0)
    path = F.regexp_replace("path", f"^(?:/[^/]*(?=/)){{0,{depth}}}", "")
    ends = [F.regexp_extract(F.col(url), pattern, 1) for pattern in (r"(?s)^(.*?://)", r"(?s)^.*?://[^?#]*(.*)$")]
    return F.when(F.contains(F.col(url), F.lit("://")), F.concat(ends[0], F.array_join(own_labels(rules), "."), path, ends[1])).otherwise(F.col(url))


def context_keys(data: np.ndarray, at: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """For each order and byte, a 64-bit hash of its context and one of context and byte.  A text begins after zeros."""
    place = np.arange(len(data)) - np.repeat(at[:-1], np.diff(at))
    context = np.zeros(len(data), np.uint64)
    keys = np.zeros((2, order + 1, len(data)), np.uint64)
    for n in range(order + 1):
        if n:
            before = np.zeros(len(data), np.uint64)
            before[n:] = data[:-n].astype(np.uint64) + np.uint64(1)
            before[place < n] = 0
            context = mix(context * np.uint64(257) + before + np.uint64(n))
        keys[0, n] = context
        keys[1, n] = mix(context + data.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(7))
    return keys[0], keys[1]


@dataclass
class MarkovModels:
    """Models of several groups of texts: how often each group has a context, alone and with the next byte."""

    keys: np.ndarray
    counts: np.ndarray  # a row for each group
    order: int
    lean: float = 4.0

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each group's counts of the given keys."""
        if not len(self.keys):
            return np.zeros((len(self.counts), len(keys)))
        at = np.searchsorted(self.keys, keys)
        at[at == len(self.keys)] = 0
        return self.counts[:, at] * (self.keys[at] == keys)

    def log_likelihoods(self, contexts: np.ndarray, follows: np.ndarray) -> np.ndarray:
        """Natural log of each byte's probability in each group; `lean` is the weight of the next shorter context, in observations."""
        p = np.full((len(self.counts), contexts.shape[1]), 1 / 256)
        for n in range(self.order + 1):
            then = self.find(follows[n])
            p = (then + self.lean * p) / (np.maximum(self.find(contexts[n]), then) + self.lean)
        return np.log(p)


def train_models(urls: DataFrame, url: str, group: str, groups: int, order: int) -> MarkovModels:
    """Models of the addresses of each group, which the column `group` numbers from 0."""
    small_batches(urls, 10_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for g in range(groups):
                chosen = batch.filter(pa.array(batch.column(1).to_numpy() == g))
                for _, _, data, at in blocks(chosen.column(0)):
                    keys, n = np.unique(np.concatenate([x.ravel() for x in context_keys(data, at, order)]), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(np.full(len(keys), g, np.int32)), pa.array(n)], names=["key", "group", "n"])

    counted = urls.select(F.col(url), F.col(group).cast("int")).mapInArrow(count, "key long, group int, n long")
    sums = [F.sum(F.when(F.col("group") == g, F.col("n")).otherwise(0)).alias(f"n{g}") for g in range(groups)]
    found = counted.groupBy("key").agg(*sums).toArrow()
    keys = found.column("key").to_numpy().view(np.uint64)
    ordered = np.argsort(keys)
    return MarkovModels(keys[ordered], np.stack([found.column(f"n{g}").to_numpy()[ordered].astype(np.float64) for g in range(groups)]), order)


def score_urls(df: DataFrame, models: MarkovModels, url: str, names: list[str]) -> DataFrame:
    """df with a column for every two groups: the log-likelihood difference per byte, above 0 where the second explains the address better."""
    shared = df.sparkSession.sparkContext.broadcast(models)

    def compute(column: pa.Array) -> list:
        out = [np.zeros((len(names), 0))]
        for _, _, data, at in blocks(column, 1 << 16):
            likely = shared.value.log_likelihoods(*context_keys(data, at, shared.value.order))
            each = np.concatenate([np.zeros((len(names), 1)), np.cumsum(likely[1::2] - likely[::2], axis=1)], axis=1)
            out.append((each[:, at[1:]] - each[:, at[:-1]]) / np.maximum(np.diff(at), 1))
        return list(np.concatenate(out, axis=1))

    return map_text(df, url, compute, [T.StructField(name, T.DoubleType()) for name in names], df.columns)


def calibrate(scored: DataFrame, blocked: str, score: str, false_blocks: float) -> float:
    """The least margin above which at most the share `false_blocks` of allowed addresses lies, and never below 0."""
    bins = scored.where(~F.col(blocked)).groupBy(F.floor(F.greatest(F.lit(-2.0), F.least(F.lit(2.0), F.col(score))) * 1000).alias("bin")).agg(F.count("*").alias("n"))
    rows = sorted(bins.collect(), reverse=True)
    total, above = sum(r.n for r in rows), 0
    for r in rows:
        above += r.n
        if above > false_blocks * total:
            return max(0.0, (r.bin + 1) / 1000)
    return 0.0


def judge_urls(df: DataFrame, rules: list[tuple[str, str, str]], url: str = "url", order: int = 5, false_blocks: float = 0.02) -> DataFrame:
    """df with `host`, `path`, `rule`, `verdict` (allow or block) and `margin`, replacing columns of these names.

    A rule (host, path, verdict) fits its host and all subdomains where the
    address's path begins with the rule's; the longest one wins.  Others are
    judged by the models, which see only what no rule goes by.  Sites are split
    in two halves by hash, and each half is judged by models of the other: a site
    of which only blocked pages are ruled would else be blocked whole.  The ruled
    addresses, judged in this way, calibrate the margin.  Null and empty
    addresses fit no rule and have a margin of 0, which allows them; so do all,
    where the rules leave any model without an address.  Repeated rows are
    judged alike.
    """
    judged = with_host_and_path(df, url).withColumns({"__rule": fitting_rule(rules), "__part": unruled_part(rules, url)}).withColumn("__blocked", F.col("__rule.verdict") == "block")
    half = F.pmod(F.xxhash64(F.coalesce(F.get(F.reverse(own_labels(rules)), F.lit(0)), F.lit(""))), F.lit(2))
    judged = judged.withColumn("__half", half)
    ruled = judged.where(F.col("__rule").isNotNull()).select("__part", "__blocked", "__half")
    models = train_models(ruled.withColumn("__group", 2 * F.col("__half") + F.col("__blocked").cast("int")), "__part", "__group", 4, order)

    def scored_by_others(rows: DataFrame, name: str) -> DataFrame:
        both = score_urls(rows, models, "__part", ["__first", "__second"])
        return both.withColumn(name, F.when(F.col("__half") == 0, F.col("__second")).otherwise(F.col("__first"))).drop("__first", "__second")

    margin = calibrate(scored_by_others(ruled, "__margin"), "__blocked", "__margin", false_blocks)
    if not models.counts.any(axis=1).all():
        margin = float("inf")
    scored = scored_by_others(judged, "margin")
    by_model = F.when(F.col("margin") > margin, "block").otherwise("allow")
    return scored.withColumns({"rule": F.col("__rule.rule"), "verdict": F.coalesce("__rule.verdict", by_model)}).drop("__rule", "__part", "__half", "__blocked")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict of each page's address."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, PAGE_RULES).select("page_id", "host", "path", "rule", "verdict", "margin")
