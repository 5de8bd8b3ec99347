"""Count the tokens of every text with a SentencePiece BPE model.

A BPE model whose pieces never span a space or a line break treats each
pre-token (spaces and the characters up to the next space or break) on its own,
so a text's count is the sum of its pre-tokens' counts.  Those come from two
tiers on the map side: a compact hash table of the most frequent pre-tokens,
broadcast once, and a cache in each Python worker for the rest, which the model
encodes when first met.  No pre-token is shuffled; only each task's short list
of frequent ones is, to build the first tier.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeport.llm.text_arrays import blocks, map_text, small_batches, span_hashes

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
_MODELS: dict = {}
_CACHES: dict = {}


def model_path(name: str = MODEL_FILE) -> str:
    """The model's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load(path: str):
    """The model and whether pre-tokens can be encoded apart, once per process."""
    if path not in _MODELS:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = (model.id_to_piece(i) for i in range(model.vocab_size()))
        apart = not any(SPACE in p.lstrip(SPACE) or "\n" in p for p in pieces)
        sample = "a  b \n cﬁ ① "
        apart = apart and model.normalize(sample).replace(SPACE, " ") in (sample, " " + sample)
        _MODELS[path] = model, apart
    return _MODELS[path]


class LengthTable:
    """Token counts by pre-token hash in a fixed number of slots; of two in one slot the later stays."""

    def __init__(self, bits: int):
        self.mask = np.uint64((1 << bits) - 1)
        self.keys = np.zeros(1 << bits, np.uint64)
        self.lengths = np.zeros(1 << bits, np.int32)

    def put(self, keys: np.ndarray, lengths: np.ndarray) -> None:
        at = keys & self.mask
        self.keys[at], self.lengths[at] = keys, lengths

    def look(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each key's length, and whether it is here."""
        at = keys & self.mask
        return self.lengths[at], self.keys[at] == keys


def pre_tokens(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of rows: first row, end row, bytes, pre-tokens' starts, ends and hashes, and each row's first one.

    Each text gets the space that the model puts before it, so that its first
    pre-token is like any other.
    """
    column = column.fill_null("") if column.null_count else column
    if pc.any(pc.match_substring(column, SPACE)).as_py():
        column = pc.replace_substring(column, SPACE, " ")
    column = pc.binary_join_element_wise(pa.scalar(" ", column.type), column, pa.scalar("", column.type))
    for first, end, data, at in blocks(column):
        space = data == 0x20
        cut = data == 0x0A
        cut[1:] |= space[1:] & ~space[:-1]
        cut[at[:-1]] = True
        start = np.flatnonzero(cut)
        stop = np.append(start[1:], len(data))
        yield first, end, data, start, stop, span_hashes(data, start, stop), np.searchsorted(start, at)


def encode_pre_tokens(model, texts: list[str]) -> list[list[int]]:
    """Token ids of pre-tokens, which begin with a space or a line break."""
    # The model puts a space before what it gets: it stands for the first one here, and is one token before a break.
    found = model.encode([x[1:] if x[0] == " " else x for x in texts], num_threads=1)
    space = model.encode("\n")[:1]
    return [space if x == " " else ids[x[0] == "\n":] for x, ids in zip(texts, found, strict=True)]


def encode_lengths(model, texts: list[str]) -> np.ndarray:
    """How many tokens each pre-token has."""
    return np.array([len(ids) for ids in encode_pre_tokens(model, texts)], np.int32)


class TokenTable:
    """Token ids by pre-token hash; of two in one slot the later stays, and a table of more than `most` ids begins anew."""

    def __init__(self, bits: int = 20, most: int = 1 << 24):
        self.mask, self.most = np.uint64((1 << bits) - 1), most
        self.keys = np.zeros(1 << bits, np.uint64)
        self.places = np.zeros((1 << bits, 2), np.int64)  # first id and number of ids
        self.ids, self.used = np.zeros(0, np.int32), 0

    def look(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each key's ids are, and whether it is here.  Places hold until the next look."""
        if self.used > self.most:
            self.keys[:] = 0
            self.ids, self.used = np.zeros(0, np.int32), 0
        at = keys & self.mask
        return self.places[at], self.keys[at] == keys

    def put(self, keys: np.ndarray, found: list[list[int]]) -> np.ndarray:
        """Add ids; returns where they are."""
        many = np.array([len(x) for x in found], np.int64)
        end = self.used + int(many.sum())
        if end > len(self.ids):
            self.ids = np.concatenate([self.ids[: self.used], np.zeros(2 * end - self.used, np.int32)])
        self.ids[self.used : end] = np.fromiter(chain.from_iterable(found), np.int32, end - self.used)
        places = np.stack([self.used + np.cumsum(many) - many, many], axis=1)
        at = keys & self.mask
        self.keys[at], self.places[at], self.used = keys, places, end
        return places


def text_tokens(column: pa.Array, path: str, table: TokenTable) -> Iterator[np.ndarray]:
    """The token ids of each text, as the model at `path` gives them for the whole text.

    Where pre-tokens can be encoded apart, the model sees only those that
    `table` doesn't hold yet.
    """
    model, apart = load(path)
    if not apart:
        yield from (np.array(model.encode(x.as_py() or ""), np.int32) for x in column)
        return
    empty = pc.fill_null(pc.equal(pc.binary_length(column), 0), True).to_numpy(zero_copy_only=False)
    for first, end, data, start, stop, hashes, rows in pre_tokens(column):
        places, here = table.look(hashes)
        rest = np.flatnonzero(~here)
        if len(rest):
            keys, at, back = np.unique(hashes[rest], return_index=True, return_inverse=True)
            places[rest] = table.put(keys, encode_pre_tokens(model, [data[start[i] : stop[i]].tobytes().decode() for i in rest[at]]))[back]
        ends = np.concatenate([[0], np.cumsum(places[:, 1])])
        ids = table.ids[np.repeat(places[:, 0] - ends[:-1], places[:, 1]) + np.arange(ends[-1])]
        cut = ends[rows]
        yield from (ids[:0] if none else ids[a:b] for none, a, b in zip(empty[first:end], cut[:-1], cut[1:], strict=True))


def frequent_pre_tokens(df: DataFrame, text: str, size: int, per_task: int = 1 << 14) -> list[str]:
    """The pre-tokens that occur most often in all texts.

    Each task counts all of its pre-tokens and hands on the `per_task` most
    frequent of them, so what is shuffled is small and doesn't depend on the
    length of the texts.
    """
    small_batches(df)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, words = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, object)
        for batch in batches:
            for _, _, data, start, stop, hashes, _ in pre_tokens(batch.column(0)):
                own, at, n = np.unique(hashes, return_index=True, return_counts=True)
                top = np.flatnonzero((n > 1) & (stop[at] - start[at] <= 64))
                texts = np.array([data[start[i] : stop[i]].tobytes() for i in at[top]] + [None], object)[:-1]
                keys, places, back = np.unique(np.concatenate([keys, own[top]]), return_index=True, return_inverse=True)
                counts = np.bincount(back, np.concatenate([counts, n[top]])).astype(np.int64)
                words = np.concatenate([words, texts])[places]
                if len(keys) > 4 * per_task:
                    most = np.argpartition(-counts, per_task)[:per_task]
                    most.sort()
                    keys, counts, words = keys[most], counts[most], words[most]
        most = np.argsort(-counts, kind="stable")[:per_task]
        yield pa.RecordBatch.from_arrays([pa.array([w.decode() for w in words[most]], pa.string()), pa.array(counts[most])], names=["piece", "n"])

    found = df.select(df[f"`{text}`"].cast("string").alias("t")).mapInArrow(count, "piece string, n long")
    top = found.groupBy("piece").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "piece").limit(size)
    return [r.piece for r in top.collect()]


def count_tokens(df: DataFrame, path: str, text: str = "text", keep: list[str] | None = None, table_size: int = 1 << 15, cache_bits: int = 20) -> DataFrame:
    """`n_bytes` (UTF-8) and `n_tokens` of each text, beside the columns `keep` (by default all).

    Counts are those of the model at `path` for the whole text, without begin
    and end tokens.  Null and empty texts have none.  Rows stay as they are:
    repeated ones are counted each.  `table_size` bounds the broadcast table
    and 2^`cache_bits` each worker's cache; neither changes a count.  Columns
    of df named like the new ones are replaced.
    """
    model, apart = load(path)
    table = LengthTable((4 * table_size - 1).bit_length())
    if apart:
        words = frequent_pre_tokens(df, text, table_size)
        if words:
            joined = [w.encode() for w in words]
            ends = np.cumsum([len(w) for w in joined])
            starts = np.append(0, ends[:-1])
            keys = span_hashes(np.frombuffer(b"".join(joined), np.uint8), starts, ends)
            table.put(keys[::-1], encode_lengths(model, words)[::-1])
    shared = df.sparkSession.sparkContext.broadcast(table)

    def compute(column: pa.Array) -> list:
        model, apart = load(path)
        n_bytes = pc.fill_null(pc.binary_length(column), 0).cast(pa.int64())
        if not apart:
            return [n_bytes, [len(x) for x in model.encode(column.fill_null("").to_pylist(), num_threads=1)]]
        frequent = shared.value
        cache = _CACHES.setdefault((path, cache_bits), LengthTable(cache_bits))
        total = np.zeros(len(column), np.int64)
        for first, end, data, start, stop, hashes, rows in pre_tokens(column):
            lengths, here = frequent.look(hashes)
            rest = np.flatnonzero(~here)
            lengths[rest], here = cache.look(hashes[rest])
            rest = rest[~here]
            if len(rest):
                keys, at, back = np.unique(hashes[rest], return_index=True, return_inverse=True)
                new = encode_lengths(model, [data[start[i] : stop[i]].tobytes().decode() for i in rest[at]])
                cache.put(keys, new)
                lengths[rest] = new[back]
            sums = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
            total[first:end] = sums[rows[1:]] - sums[rows[:-1]]
        total[n_bytes.to_numpy() == 0] = 0
        return [n_bytes, total]

    fields = [T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())]
    return map_text(df, text, compute, fields, df.columns if keep is None else keep)


def document_token_counts(spark: SparkSession, folder: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of each document, and whether it is longer than a context of `limit` tokens."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    counted = count_tokens(documents, model_path(), keep=["doc_id"])
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
