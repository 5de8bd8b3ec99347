"""Texts as byte arrays: words, word hashes and shingles of many documents at once.

Spark hands Python workers Arrow batches, whose string columns are one byte
buffer with offsets.  The helpers here work on that buffer with numpy, so no
Python string is made for a document.  Texts are taken in blocks of about a
megabyte, which bounds memory however many rows a batch has.

Hashes have 64 bits and are the same on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

BYTES = np.arange(256)
_UPPER = (BYTES >= 0x41) & (BYTES <= 0x5A)
#: Letters, digits and everything beyond ASCII.
ALPHANUMERIC = (BYTES >= 0x80) | ((BYTES >= 0x30) & (BYTES <= 0x39)) | _UPPER | ((BYTES >= 0x61) & (BYTES <= 0x7A))
#: Everything but space, tab, line feed, vertical tab, form feed and carriage return.
NOT_SPACE = ~((BYTES == 0x20) | ((BYTES >= 0x09) & (BYTES <= 0x0D)))

_BYTE_VALUE = np.random.default_rng(20240101).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_VALUE = _BYTE_VALUE[np.where(_UPPER, BYTES + 32, BYTES)]
_POWERS: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash base and its inverse to the powers 0 .. n-1, modulo 2^64."""
    if len(_POWERS.get("up", ())) < n:
        size = max(n, BLOCK_BYTES + 4096)
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"][:n], _POWERS["down"][:n]


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string column's bytes and its rows' offsets into them; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    chars = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return chars[at[0] : at[-1]], at - at[0]


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole rows of about `size` bytes: first row, end row, bytes, offsets."""
    data, at = buffers(column)
    first, n = 0, len(at) - 1
    while first < n:
        end = min(n, max(first + 1, int(np.searchsorted(at, at[first] + size, "right")) - 1))
        yield first, end, data[at[first] : at[end]], at[first : end + 1] - at[first]
        first = end


class Words:
    """The words of a block of texts, in order.

    `start` and `end` are byte positions in the block, `first` has the index of
    each text's first word and, at its end, the number of words.
    """

    def __init__(self, data: np.ndarray, at: np.ndarray, word_bytes: np.ndarray):
        inside = word_bytes[data]
        n = len(data)
        before, after = np.zeros(n, bool), np.zeros(n, bool)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        before[at[:-1][at[:-1] < n]] = False
        after[at[1:][at[1:] > 0] - 1] = False
        self.data = data
        self.start = np.flatnonzero(inside & ~before)
        self.end = np.flatnonzero(inside & ~after) + 1
        self.first = np.searchsorted(self.start, at)
        self.count = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.start)

    def hashes(self, lower: bool = True) -> np.ndarray:
        """One hash per word; `lower` takes A-Z as a-z."""
        return span_hashes(self.data, self.start, self.end, lower)

    def text_of(self) -> np.ndarray:
        """The row that each word is in."""
        return np.repeat(np.arange(len(self.count)), self.count)

    def room(self) -> np.ndarray:
        """How many words there are from each word to the end of its text."""
        return np.repeat(self.first[1:], self.count) - np.arange(len(self.start))


def string_sums(data: np.ndarray, lower: bool = False) -> np.ndarray:
    """Running sums of the bytes' hash terms, from which any span's hash is made."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER_VALUE if lower else _BYTE_VALUE)[data] * powers(len(data) + 1)[0][: len(data)], out=total[1:])
    return total


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """A hash for each byte span of `data`; equal spans have equal hashes."""
    total, down = string_sums(data, lower), powers(len(data) + 1)[1]
    return mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))


def shingles_at(words: np.ndarray, places: np.ndarray, k: int) -> np.ndarray:
    """The hash of the k consecutive words from each of `places`."""
    out = np.zeros(len(places), np.uint64)
    for j in range(k):
        out += words[places + j] * np.uint64(pow(_BASE, 2 * j + 1, 1 << 64))
    return mix(out)


def shingle_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """`shingles_at` for every word; the last k-1 places have fewer words and are to be masked."""
    out = np.zeros(len(words), np.uint64)
    for j in range(min(k, len(words))):
        out[: len(words) - j] += words[j:] * np.uint64(pow(_BASE, 2 * j + 1, 1 << 64))
    return mix(out)


def per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the words' values for each text."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[first[1:]] - total[first[:-1]]


class HashSet:
    """Fixed 64-bit keys with a quick test for many values at once."""

    def __init__(self, keys: np.ndarray, bits: int = 20):
        self.keys = np.unique(keys.astype(np.uint64))
        self.shift = np.uint64(64 - bits)
        self.seen = np.zeros(1 << bits, bool)
        self.seen[self.keys >> self.shift] = True

    def __len__(self) -> int:
        return len(self.keys)

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in `values` that hold a key, and that key's index."""
        maybe = np.flatnonzero(self.seen[values >> self.shift])
        at = np.searchsorted(self.keys, values[maybe])
        at[at == len(self.keys)] = 0
        real = self.keys[at] == values[maybe] if len(self.keys) else np.zeros(len(maybe), bool)
        return maybe[real], at[real]


def small_batches(df: DataFrame, rows: int = 1000) -> None:
    """Lower the session's rows per Arrow batch, as rows that hold whole texts are large."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if int(df.sparkSession.conf.get(key)) > rows:
        df.sparkSession.conf.set(key, str(rows))


def map_text(df: DataFrame, text: str, compute: Callable[[pa.Array], list], fields: list[T.StructField], keep: list[str]) -> DataFrame:
    """The columns `keep` of df and new ones that `compute` makes of each Arrow batch of texts.

    New columns take the place of kept ones of the same name in any case, as
    with `withColumn`.  Rows keep their place, so nothing is shuffled.
    """
    small_batches(df)
    new = {f.name.lower() for f in fields}
    kept = [c for c in keep if c.lower() not in new]
    names = {c: f"__{i}" for i, c in enumerate(kept)}
    source = df.select(*[df[f"`{c}`"].alias(names[c]) for c in kept])
    at = kept.index(text) if text in kept and isinstance(df.schema[text].dataType, T.StringType) else len(kept)
    if at == len(kept):
        source = df.select(*[df[f"`{c}`"].alias(names[c]) for c in kept], df[f"`{text}`"].cast("string").alias("__text"))
    schema = T.StructType([*(T.StructField(c, source.schema[names[c]].dataType) for c in kept), *fields])
    arrow = to_arrow_schema(T.StructType(fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = compute(batch.column(at))
            made = [x if isinstance(x, pa.Array) else pa.array(x, f.type) for x, f in zip(made, arrow, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *made], names=schema.names)

    return source.mapInArrow(run, schema)
