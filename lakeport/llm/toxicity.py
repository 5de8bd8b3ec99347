"""Score texts for toxicity with a factorization machine over hashed terms.

A linear model adds up what each term says by itself.  A factorization machine
also gives each term a short vector and adds the products of all pairs'
vectors, so it can learn that two terms are harmful together, such as an insult
beside the name of a group, where neither is alone.

Training reads a bounded sample of labelled texts, whose term lists are small
enough for one machine.  The fitted weights have a fixed size and are broadcast;
scoring reads whole texts in place.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeport.llm.text_arrays import ALPHANUMERIC, Words, blocks, map_text


def text_terms(column: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed terms (words in lower case) of all texts, in text order, and where each text's begin."""
    terms, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for first, end, data, at in blocks(column):
        words = Words(data, at, ALPHANUMERIC)
        slots = (words.hashes() >> np.uint64(64 - bits)).astype(np.int64)
        both = np.unique((words.text_of() << bits) | slots)
        terms.append(both & ((1 << bits) - 1))
        counts.append(np.bincount(both >> bits, minlength=end - first))
    return np.concatenate(terms), np.concatenate([[0], np.cumsum(np.concatenate(counts))])


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of consecutive rows of `values`, which begin at `first`."""
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return total[first[1:]] - total[first[:-1]]


@dataclass
class FactorizationMachine:
    """`bias`, one weight and one vector for each term slot."""

    bits: int
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def margin(self, terms: np.ndarray, first: np.ndarray) -> np.ndarray:
        v = self.vectors[terms]
        pairs = (sums(v, first) ** 2 - sums(v**2, first)).sum(axis=1) / 2
        return self.bias + sums(self.weights[terms], first) + pairs

    def score(self, terms: np.ndarray, first: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(terms, first), -30, 30)))


def shrunk(x: np.ndarray, by: np.ndarray) -> np.ndarray:
    """Each value moved towards 0, and no further than 0."""
    return np.sign(x) * np.maximum(np.abs(x) - by, 0)


def fit(terms: np.ndarray, first: np.ndarray, labels: np.ndarray, bits: int, factors: int = 4, steps: int = 600, batch: int = 256, rate: float = 0.1, decay: float = 1e-3, least_texts: int = 8, seed: int = 7) -> FactorizationMachine:
    """Fit by mini-batches with Adagrad steps on the logistic loss.

    Terms of fewer than `least_texts` texts keep weight 0, and each step moves
    all others towards 0 in proportion to `decay`, so that chance words of a
    text end at 0.
    """
    rng = np.random.default_rng(seed)
    seen = np.flatnonzero(np.bincount(terms, minlength=1 << bits) >= least_texts)
    model = FactorizationMachine(bits, 0.0, np.zeros(1 << bits, np.float32), np.zeros((1 << bits, factors), np.float32))
    if not len(labels) or labels.min() == labels.max():
        model.bias = float(2 * labels.mean() - 1) * 3 if len(labels) else -3.0
        return model
    small = np.full(1 << bits, -1)
    small[seen] = np.arange(len(seen))
    rows = np.repeat(np.arange(len(labels)), np.diff(first))
    known = small[terms] >= 0
    terms, rows = small[terms[known]], rows[known]
    first = np.searchsorted(rows, np.arange(len(labels) + 1))
    w, v = np.zeros(len(seen)), rng.normal(0, 0.01, (len(seen), factors))
    bias, w_step, v_step = float(np.log(labels.mean() / (1 - labels.mean()))), np.full(len(seen), 1e-3), np.full((len(seen), factors), 1e-3)
    per_pass = max(1, len(labels) // batch)
    for _ in range(-(-steps // per_pass)):
        for some in np.array_split(rng.permutation(len(labels)), per_pass):
            n = first[some + 1] - first[some]
            at = np.concatenate([[0], np.cumsum(n)])
            t = terms[np.repeat(first[some] - at[:-1], n) + np.arange(at[-1])]
            vt = v[t]
            total = sums(vt, at)
            margin = bias + sums(w[t], at) + ((total**2 - sums(vt**2, at)).sum(axis=1)) / 2
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[some]) / len(some)
            each = np.repeat(error, n)
            g = np.bincount(t, each, len(seen))
            w_step += g**2
            w = shrunk(w - rate * g / np.sqrt(w_step), rate * decay / np.sqrt(w_step))
            part = each[:, None] * (np.repeat(total, n, axis=0) - vt)
            g = np.stack([np.bincount(t, part[:, k], len(seen)) for k in range(factors)], axis=1)
            v_step += g**2
            v = shrunk(v - rate * g / np.sqrt(v_step), rate * decay / np.sqrt(v_step))
            bias -= rate * error.sum()
    model.bias, model.weights[seen], model.vectors[seen] = bias, w, v
    return model


def train_toxicity(documents: DataFrame, labels: DataFrame, usable: Column | None = None, key: str = "doc_id", text: str = "text", label: str = "toxic", max_rows: int = 20_000, bits: int = 18) -> FactorizationMachine:
    """A model of `label` (0 or 1) fitted on at most `max_rows` labelled texts, half of them of each label.

    The rows are those of the smallest key hashes, so a choice can be repeated.
    Where one label is sampled more than the other, the bias is corrected by it,
    so that scores don't depend on the number of labels.
    `usable` is a condition on the key that a row must meet to be learned from.
    Rows without key or label are left out.
    """
    chosen = labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1))
    chosen = chosen.where(usable) if usable is not None else chosen
    chosen = chosen.select(F.col(key).alias("__key"), F.col(label).cast("int").alias("__label")).distinct()
    halves = [chosen.where(F.col("__label") == y).orderBy(F.xxhash64("__key"), "__key").limit(max_rows // 2) for y in (0, 1)]
    sample = documents.select(F.col(key).alias("__key"), F.col(text).alias("__text")).join(F.broadcast(halves[0].unionAll(halves[1])), "__key")

    def compute(column: pa.Array) -> list:
        terms, first = text_terms(column, bits)
        return [pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(terms, pa.int32()))]

    rows = map_text(sample, "__text", compute, [T.StructField("terms", T.ArrayType(T.IntegerType()))], ["__key", "__label"])
    table = rows.toArrow().sort_by([("__key", "ascending"), ("__label", "ascending")])
    lists = table.column("terms").combine_chunks() if len(table) else pa.array([], pa.list_(pa.int32()))
    first = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))])
    model = fit(lists.flatten().to_numpy().astype(np.int64), first, table.column("__label").to_numpy().astype(float), bits)
    total = {r["__label"]: r["count"] for r in chosen.groupBy("__label").count().collect()}
    if len(total) == 2:
        clean, toxic = (min(1.0, max_rows // 2 / total[y]) for y in (0, 1))
        model.bias -= float(np.log(toxic / clean))
    return model


def score_toxicity(documents: DataFrame, model: FactorizationMachine, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """`score` (0 to 1, higher: likelier toxic) of each whole text, beside the columns `keep` (by default all).

    Null and empty texts get the score of a text without terms.  Repeated rows
    are scored each; a column of `documents` named `score` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def compute(column: pa.Array) -> list:
        return [shared.value.score(*text_terms(column, shared.value.bits))]

    return map_text(documents, text, compute, [T.StructField("score", T.DoubleType())], documents.columns if keep is None else keep)


def held_out(key: str = "doc_id") -> Column:
    """The third of all ids whose labels are never learned from; rows without an id are not in it."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of each document, learned from two thirds of the labels."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = train_toxicity(documents, spark.read.parquet(f"{folder}/labels.parquet"), ~held_out())
    scored = score_toxicity(documents, model, keep=["doc_id"])
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
