"""Find passages of benchmark items in training documents by winnowing.

Of every `window - gram + 1` consecutive grams of a text, the smallest hash is
kept as its fingerprint.  Two texts that share `window` consecutive words then
share a fingerprint, so a document needs to be compared with the benchmark only
where one of its fingerprints is also an item's; from there the match is
extended to whole windows.  Items shorter than a window are looked for whole.

The benchmark is the small side.  It is taken in blocks of a set size, each of
which is indexed and broadcast; documents are read in place and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeport.llm.text_arrays import ALPHANUMERIC, HashSet, Words, blocks, map_text, shingle_hashes, shingles_at


def winnow(grams: np.ndarray, room: np.ndarray, gram: int, window: int) -> np.ndarray:
    """Places of the smallest hash in each run of grams that spans `window` words of one text.

    `grams` has a hash for the gram at each word and `room` the words from
    there to the text's end.
    """
    run = window - gram + 1
    inside = np.flatnonzero(room >= window)
    if not len(inside):
        return inside
    least, offset = grams[inside], np.zeros(len(inside), np.int64)
    for j in range(1, run):
        smaller = grams[inside + j] < least
        least = np.where(smaller, grams[inside + j], least)
        offset[smaller] = j
    chosen = np.zeros(len(grams), bool)
    chosen[inside + offset] = True
    return np.flatnonzero(chosen)


class BenchmarkIndex:
    """Windows of some benchmark items, by length in words, and their fingerprints."""

    def __init__(self, items: list[tuple[str, str]], gram: int, window: int):
        self.gram, self.window, self.items = gram, window, [name for name, _ in items]
        texts = pa.array([text for _, text in items], pa.large_string())
        fingerprints, found = [np.zeros(0, np.uint64)], {}
        for first, _, data, at in blocks(texts):
            words = Words(data, at, ALPHANUMERIC)
            hashes, room, row = words.hashes(), words.room(), words.text_of()
            grams = shingle_hashes(hashes, gram)
            fingerprints.append(grams[winnow(grams, room, gram, window)])
            size = np.minimum(words.count[row], window)
            for n in np.unique(size):
                at_n = np.flatnonzero((size == n) & (room >= n))
                found.setdefault(int(n), []).append((shingle_hashes(hashes, int(n))[at_n], row[at_n] + first))
        self.fingerprints = HashSet(np.concatenate(fingerprints))
        self.windows = {}
        for n, parts in found.items():
            keys, rows = (np.concatenate(x) for x in zip(*parts, strict=True))
            order = np.lexsort((rows, keys))
            keys, rows = keys[order], rows[order]
            lookup = HashSet(keys)
            self.windows[n] = lookup, np.searchsorted(keys, lookup.keys, "left"), np.searchsorted(keys, lookup.keys, "right"), rows

    def matches(self, words: Words) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """Which words are in a window of an item, and pairs of text and item."""
        hashes, room = words.hashes(), words.room()
        depth, pairs = np.zeros(len(words) + 1, np.int64), []
        for n, (lookup, left, right, rows) in self.windows.items():
            if n == self.window:
                grams = shingle_hashes(hashes, self.gram)
                places = winnow(grams, room, self.gram, n)
                shared = places[self.fingerprints.find(grams[places])[0]]
                near = (shared[:, None] - np.arange(n - self.gram + 1)).ravel()
                near = np.unique(near[near >= 0])
                near = near[room[near] >= n]
            else:
                near = np.flatnonzero(room >= n)
            if not len(near):
                continue
            at, key = lookup.find(shingles_at(hashes, near, n))
            start = near[at]
            np.add.at(depth, start, 1)
            np.add.at(depth, start + n, -1)
            text = np.searchsorted(words.first, start, "right") - 1
            both = np.unique(text * len(lookup.keys) + key)
            text, key = both // len(lookup.keys), both % len(lookup.keys)
            many = right[key] - left[key]
            place = np.repeat(left[key] - np.concatenate([[0], np.cumsum(many)[:-1]]), many) + np.arange(many.sum())
            pairs.append((np.repeat(text, many), rows[place]))
        return np.cumsum(depth[:-1]) > 0, pairs


def item_blocks(items: DataFrame, item_id: str, text: str, words: int) -> Iterator[list[tuple[str, str]]]:
    """The items with words, in lists of about `words` words; one longer item is a list of its own."""
    rows, size = [], 0
    chosen = items.select(F.col(f"`{item_id}`").cast("string"), F.col(f"`{text}`").cast("string")).where(F.col(f"`{text}`").isNotNull())
    for name, body in chosen.toLocalIterator():
        n = body.count(" ") + body.count("\n") + 1
        if rows and size + n > words:
            yield rows
            rows, size = [], 0
        rows.append((name, body))
        size += n
    if rows:
        yield rows


def find_benchmark_passages(documents: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", keep: list[str] | None = None, window: int = 10, gram: int = 5, block_words: int = 1_000_000) -> DataFrame:
    """`n_words`, `hits` and `items` of each document, beside the columns `keep` (by default all).

    Words are runs of letters, digits and characters beyond ASCII, in any case.
    `hits` has the places, from 0, of the document's words that lie in an item's
    passage of `window` words; `items` has the distinct ids, as
    strings, of the items with such a passage.  An item of fewer words counts
    where it stands whole.  Null and empty texts have no words; items without
    words are never found; items without an id mark words but are not listed;
    rows with the same item id are one item.  Columns of `documents` named like
    the new ones are replaced.
    """
    context = documents.sparkSession.sparkContext
    keep = documents.columns if keep is None else keep
    fields = [T.StructField("n_words", T.LongType()), T.StructField("hits", T.ArrayType(T.IntegerType())), T.StructField("items", T.ArrayType(T.StringType()))]

    def search(df: DataFrame, index, kept: list[str], names: list[str]) -> DataFrame:
        def compute(column: pa.Array) -> list:
            n_words, hits, found = [np.zeros(0, np.int64)], [], []
            for first, end, data, at in blocks(column):
                words = Words(data, at, ALPHANUMERIC)
                n_words.append(words.count)
                hit, pairs = index.value.matches(words)
                places = np.flatnonzero(hit)
                cut = np.searchsorted(places, words.first)
                hits += [places[a:b] - start for a, b, start in zip(cut[:-1], cut[1:], words.first[:-1], strict=True)]
                names_of = [set() for _ in range(end - first)]
                for texts, rows in pairs:
                    for t, r in zip(texts.tolist(), rows.tolist(), strict=True):
                        names_of[t].add(index.value.items[r])
                found += [sorted(x - {None}) for x in names_of]
            return [np.concatenate(n_words), hits, found]

        made = [T.StructField(n, f.dataType) for n, f in zip(names, fields, strict=True)]
        return map_text(df, text, compute, made, kept)

    parts = [context.broadcast(BenchmarkIndex(rows, gram, window)) for rows in item_blocks(items, item_id, item_text, block_words)]
    parts = parts or [context.broadcast(BenchmarkIndex([], gram, window))]
    if len(parts) == 1:
        return search(documents, parts[0], keep, [f.name for f in fields])
    # Each block adds columns of its own to the rows, which are put together in the end.
    df, made = documents.select(*dict.fromkeys([*keep, text])), []
    for i, part in enumerate(parts):
        made.append([f"__{f.name}_{i}" for f in fields])
        df = search(df, part, [c for c in df.columns], made[-1])
    union = {name: F.array_sort(F.array_distinct(F.concat(*[F.col(names[k]) for names in made]))) for k, name in ((1, "hits"), (2, "items"))}
    new = {"n_words": F.col(made[-1][0])} | union
    return df.select(*[df[f"`{c}`"] for c in keep if c.lower() not in new], *[c.alias(n) for n, c in new.items()])


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in a passage of a benchmark item, and a digest of those items' ids."""
    found = find_benchmark_passages(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"), keep=["doc_id"])
    return found.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
