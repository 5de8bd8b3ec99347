"""Group the spelling variants of a corpus: words that differ from a far more frequent one by a single letter.

The words' neighbourhoods are searched with Bloom filters.  Every word of the
vocabulary sets a few bits of one 64-bit block in the filter of its length.  The
filters go to all workers, which change each word in every way by one letter and
ask the filter of the new length.  Only the hits are shuffled: a join with the
vocabulary itself removes the false ones.

A deletion finds the same pairs as an insertion from the other side, and a
replacement by a greater letter those by a smaller one, so half of the changes are
enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeport.llm.text_arrays import mix
from lakeport.session import fresh_dir

LETTERS = "[A-Za-zÀ-ÿ]"
BITS_PER_WORD = 16
FILTER_WORDS = 1 << 24  # words of one round, whose filters take up to 32 MB
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def word_counts(df: DataFrame, text: str = "text", least_length: int = 6, least_count: int = 5) -> DataFrame:
    """Every `word` of the texts in lower case (A-Z only) and its number of occurrences `n`.

    Words are the longest runs of `LETTERS`.  Null and empty texts have none.
    """
    found = df.select(F.explode(F.regexp_extract_all(df[f"`{text}`"].cast("string"), F.lit(f"({LETTERS}{{{least_length},}})"))).alias("word"))
    counted = found.groupBy("word").agg(F.count("*").alias("n"))
    lower = F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return counted.groupBy(lower.alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def letters_by_length(words: pa.Array, cells: int = 1 << 18) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The words' places and a matrix of their code points, for words of equal length and a bounded number at a time."""
    words = words.to_pylist()
    lengths = np.array([len(w) for w in words], np.int64)
    for n in np.unique(lengths).tolist():
        places, rows = np.flatnonzero(lengths == n), max(1, cells // max(n, 1))
        for first in range(0, len(places), rows):
            some = places[first : first + rows]
            yield some, np.frombuffer("".join(words[i] for i in some).encode("utf-32-le"), np.uint32).reshape(len(some), n).astype(np.uint64)


def base_powers(n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n, _BASE)]))


def word_keys(letters: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of letters."""
    return mix((letters * base_powers(letters.shape[1])[:-1]).sum(1, dtype=np.uint64))


class Filters:
    """Where the filter of each word length begins among all blocks, and how many blocks it has."""

    def __init__(self, words_by_length: dict[int, int]):
        self.start, self.size, self.blocks = {}, {}, 0
        for length, n in sorted(words_by_length.items()):
            self.start[length], self.size[length] = self.blocks, -(-n * BITS_PER_WORD // 64)
            self.blocks += self.size[length]

    def block(self, length: int, keys: np.ndarray) -> np.ndarray:
        return ((keys >> np.uint64(32)) % np.uint64(self.size[length])).astype(np.int64) + self.start[length]

    @staticmethod
    def bits(keys: np.ndarray) -> np.ndarray:
        """The four bits (or fewer, if equal) that a word sets in its block."""
        out = np.zeros(keys.shape, np.uint64)
        for k in range(4):
            out |= np.uint64(1) << ((keys >> np.uint64(6 * k)) & np.uint64(63))
        return out


def neighbour_keys(letters: np.ndarray, alphabet: list[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length, rows and keys of what the words become without one letter or with a greater one in its place."""
    length = letters.shape[1]
    power = base_powers(length)[:-1]
    terms = letters * power
    total = terms.sum(1, dtype=np.uint64)[:, None]
    upto = np.cumsum(terms, axis=1, dtype=np.uint64)
    once = np.ones(letters.shape, bool)  # of equal letters in a row, one deletion is enough
    once[:, 1:] = letters[:, 1:] != letters[:, :-1]
    yield length - 1, np.nonzero(once)[0], mix((upto - terms + (total - upto) * _INVERSE)[once])
    for letter in alphabet:
        greater = letters < letter
        yield length, np.nonzero(greater)[0], mix((total - terms + np.uint64(letter) * power)[greater])


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs `word`, `near` of the vocabulary that differ by one letter inserted, deleted or replaced, both ways round.

    `vocabulary` has distinct words in the column `word` and their `word_keys`
    in `key`; it is read several times.
    """
    spark = vocabulary.sparkSession
    alphabet = sorted(ord(r[0]) for r in vocabulary.select(F.explode(F.split("word", "")).alias("c")).where("c != ''").distinct().collect())
    lengths = vocabulary.groupBy(F.length("word").alias("length")).agg(F.count("*").alias("n")).collect()
    rounds = -(-sum(r.n for r in lengths) // FILTER_WORDS)
    hits = None
    for turn in range(rounds):
        part = vocabulary.where(F.pmod(F.col("key"), F.lit(rounds)) == turn)
        filters = Filters({r.length: r.n for r in (part.groupBy(F.length("word").alias("length")).agg(F.count("*").alias("n")).collect() if rounds > 1 else lengths)})

        def set_bits(batches: Iterator[pa.RecordBatch], filters: Filters = filters) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                length, key = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
                for n in np.unique(length).tolist():
                    own = key[length == n]
                    yield pa.RecordBatch.from_arrays([pa.array(filters.block(n, own)), pa.array(filters.bits(own).view(np.int64))], names=["block", "bits"])

        made = part.select(F.length("word").alias("length"), "key").mapInArrow(set_bits, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
        blocks = np.zeros(filters.blocks, np.uint64)
        blocks[made["block"].to_numpy()] = made["bits"].to_numpy().view(np.uint64)
        shared = spark.sparkContext.broadcast(blocks)

        def probe(batches: Iterator[pa.RecordBatch], filters: Filters = filters, shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                own = batch.column(1).to_numpy()
                for places, letters in letters_by_length(batch.column(0)):
                    for length, rows, keys in neighbour_keys(letters, alphabet):
                        if length in filters.size:
                            bits = filters.bits(keys)
                            hit = (shared.value[filters.block(length, keys)] & bits) == bits
                            yield pa.RecordBatch.from_arrays([pa.array(own[places[rows[hit]]]), pa.array(keys[hit].view(np.int64))], names=["key", "near_key"])

        asked = vocabulary.select("word", "key").mapInArrow(probe, "key long, near_key long")
        hits = asked if hits is None else hits.unionAll(asked)
    if hits is None:
        hits = spark.createDataFrame([], "key long, near_key long")
    # Equal keys of different words are possible, if hardly ever, so the words themselves decide.
    named = hits.join(vocabulary.select(F.col("key").alias("near_key"), F.col("word").alias("near")), "near_key").join(vocabulary.select("key", "word"), "key")
    pairs = named.where(F.levenshtein("word", "near", 1) == 1).select("word", "near").distinct()
    return pairs.unionAll(pairs.select(F.col("near").alias("word"), F.col("word").alias("near")))


def spelling_variants(df: DataFrame, text: str = "text", least_length: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """Every frequent word of the texts, and the usual form that it is a variant of.

    Columns: `word`, `n` (occurrences), `n_near` (words that differ by one
    letter), `form` (the most frequent of these, if it occurs at least `times`
    as often; of equal ones the least), `form_n` and `root` (the end of the
    chain of forms; the word itself if it has no form).  Null and empty texts
    and an empty table have no words.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, "spelling")

    def with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.zeros(len(batch), np.uint64)
            for places, letters in letters_by_length(batch.column(0)):
                keys[places] = word_keys(letters)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys.view(np.int64))], names=["word", "n", "key"])

    word_counts(df, text, least_length, least_count).mapInArrow(with_keys, "word string, n long, key long").write.parquet(f"{path}/words")
    vocabulary = spark.read.parquet(f"{path}/words")

    near = near_words(vocabulary).join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    usual = F.col("best.near").isNotNull() & (-F.col("best.col1") >= times * F.col("n"))
    judged = vocabulary.join(best, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.col1")).alias("form_n"))
    judged.write.parquet(f"{path}/forms")
    judged = spark.read.parquet(f"{path}/forms")

    # Each round doubles the steps taken, and a chain is short, as every form is `times` as frequent as the one before.
    roots, turn, going = judged.where("form is not null").select("word", F.col("form").alias("root")), 0, True
    while going:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).write.parquet(f"{path}/roots/{turn}")
        roots, turn = spark.read.parquet(f"{path}/roots/{turn}"), turn + 1
        going = not roots.where("moved").isEmpty()
    return judged.join(roots.select("word", "root"), "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
