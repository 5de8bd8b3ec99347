"""Pack texts into training sequences of several permitted lengths.

Each partition packs its own texts, longest first.  A piece goes to the open
sequence that it fills best; if none has room, the length is opened that costs
least for what can still be put into it.  In the end each sequence is cut down
to the shortest permitted length that holds its contents.  Nothing is shuffled,
and a partition keeps only lengths and ids, never texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from lakeport.llm.token_counts import TokenTable, model_path, text_tokens

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096)


def sequence_cost(length: int) -> float:
    """What a training step spends on a sequence: its tokens, their attention to each other, and a fixed part."""
    return length + length**2 / 16384 + 32


def best_fit(pieces: np.ndarray, lengths: tuple[int, ...], cost: Callable[[int], float]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each piece's sequence and place in it, and each sequence's final length.

    `pieces` are sizes from 1 to the longest of `lengths`, largest first.
    """
    lengths = tuple(sorted(lengths))
    costs = {x: cost(x) for x in lengths}
    rest = int(pieces.sum())
    with_room: list[list[int]] = [[] for _ in range(lengths[-1] + 1)]
    rooms, room, used = 0, [], []  # bit r of `rooms` is set if a sequence with r free places is open
    bins, places = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64)
    for i, size in enumerate(pieces.tolist()):
        fitting = rooms >> size
        if fitting:
            r = size + (fitting & -fitting).bit_length() - 1
            b = with_room[r].pop()
            if not with_room[r]:
                rooms ^= 1 << r
        else:
            b, r = len(room), min((x for x in lengths if x >= size), key=lambda x: (costs[x] / min(x, rest), x))
            room.append(r)
            used.append(0)
        bins[i], places[i] = b, used[b]
        used[b] += size
        rest -= size
        room[b] = r - size
        if room[b]:
            with_room[room[b]].append(b)
            rooms |= 1 << room[b]
    return bins, places, np.array(lengths)[np.searchsorted(lengths, used)] if used else np.zeros(0, np.int64)


def pack(df: DataFrame, key: str, tokens: str, lengths: tuple[int, ...] = SEQUENCE_LENGTHS, cost: Callable[[int], float] = sequence_cost, most_rows: int = 1_000_000) -> DataFrame:
    """Where each text's tokens go: one row for each piece.

    `key`: as in df; `start` and `n_tokens`: the piece's part of the text's
    tokens; `sequence`, `sequence_length` and `place`: the sequence, its final
    length and the piece's first position in it.  A text longer than the
    longest sequence is cut into pieces of that length and a rest.  Texts
    without tokens (also a null count) have one row with no sequence.  Repeated
    rows and keys are packed each.  At most `most_rows` texts of a partition
    are packed together, to bound memory; further ones begin new sequences.
    """
    source = df.select(df[f"`{key}`"], df[f"`{tokens}`"].cast("long").alias("__n"))
    columns = [T.StructField(n, T.LongType()) for n in ("start", "n_tokens", "sequence", "sequence_length", "place")]
    schema = T.StructType([source.schema.fields[0], *columns])
    arrow = to_arrow_schema(schema)
    longest = max(lengths)

    def placed(batches: list[pa.RecordBatch], first_sequence: int) -> tuple[pa.Table, int]:
        table = pa.Table.from_batches(batches)
        n = table.column(1).fill_null(0).to_numpy()
        many = np.maximum(-(-n // longest), 1)
        row = np.repeat(np.arange(len(n)), many)
        start = (np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many)) * longest
        size = np.minimum(n[row] - start, longest)
        order = np.argsort(-size, kind="stable")
        row, start, size = row[order], start[order], size[order]
        full = int((size > 0).sum())
        bins, places, final = best_fit(size[:full], lengths, cost)
        empty = np.arange(len(size)) >= full
        pad = np.zeros(len(size) - full, np.int64)
        made = [start, size, *(pa.array(np.concatenate([x, pad]), mask=empty) for x in (bins + first_sequence, final[bins], places))]
        return pa.Table.from_arrays([table.column(0).take(pa.array(row)), *(pa.array(x) for x in made)], schema=arrow), len(final)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows, sequence = [], 0, TaskContext.get().partitionId() << 40
        for batch in batches:
            held.append(batch)
            rows += len(batch)
            if rows >= most_rows:
                out, n = placed(held, sequence)
                yield from out.to_batches(max_chunksize=10_000)
                held, rows, sequence = [], 0, sequence + n
        if held:
            yield from placed(held, sequence)[0].to_batches(max_chunksize=10_000)

    return source.mapInArrow(run, schema)


def pack_texts(df: DataFrame, key: str, path: str, text: str = "text", lengths: tuple[int, ...] = SEQUENCE_LENGTHS, cost: Callable[[int], float] = sequence_cost, most_tokens: int = 1 << 24) -> DataFrame:
    """The training sequences themselves: one row each, with the token ids of the model at `path`.

    `sequence` and `sequence_length`: number and final length; `tokens`: the
    ids, without begin, end or padding.  The pieces in it are told by three
    lists of equal size: `key` (as in df), `start` (the piece's first token in
    its text) and `n_tokens`.  Joined in this order, a text's pieces are its
    tokens.  A text without tokens (empty or null) has a row of its own without
    a sequence.  Repeated rows and keys are packed each.

    Each text is encoded once, and a word that a task has met before is looked up.  A task packs its texts when they have
    `most_tokens` tokens together and then begins new sequences, which bounds
    its memory to a few hundred megabytes; a single longer text is held whole.
    """
    source = df.select(df[f"`{key}`"], df[f"`{text}`"].cast("string").alias("__text"))
    kind, number = source.schema.fields[0].dataType, T.LongType()
    schema = T.StructType([
        T.StructField("sequence", number), T.StructField("sequence_length", number), T.StructField(key, T.ArrayType(kind)),
        T.StructField("start", T.ArrayType(number)), T.StructField("n_tokens", T.ArrayType(number)), T.StructField("tokens", T.ArrayType(T.IntegerType())),
    ])
    arrow, longest = to_arrow_schema(schema), max(lengths)

    def packed(keys: list, texts: list[np.ndarray], sequence: int) -> Iterator[pa.RecordBatch]:
        n = np.array([len(x) for x in texts], np.int64)
        many = -(-n // longest)
        row = np.repeat(np.arange(len(n)), many)
        start = (np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many)) * longest
        size = np.minimum(n[row] - start, longest)
        order = np.argsort(-size, kind="stable")
        bins, places, final = best_fit(size[order], lengths, cost)
        order = order[np.lexsort((places, bins))]
        first = np.concatenate([[0], np.cumsum(np.bincount(bins, minlength=len(final)))])
        for a in range(0, len(final), 256):
            b = min(a + 256, len(final))
            some, ends = order[first[a] : first[b]], first[a : b + 1] - first[a]
            ids = np.concatenate([texts[row[i]][start[i] : start[i] + size[i]] for i in some])
            pieces = [pa.array([keys[row[i]] for i in some], arrow.field(2).type.value_type), pa.array(start[some]), pa.array(size[some])]
            offsets = pa.array(ends, pa.int32())
            cut = pa.array(np.concatenate([[0], np.cumsum(size[some])])[ends], pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, x) for x in pieces]
            yield pa.RecordBatch.from_arrays([x.cast(f.type) for x, f in zip([pa.array(np.arange(a, b) + sequence), pa.array(final[a:b]), *lists, pa.ListArray.from_arrays(cut, pa.array(ids))], arrow, strict=True)], schema=arrow)
        for i in np.flatnonzero(n == 0).tolist():
            yield pa.RecordBatch.from_pylist([{key: [keys[i]], "start": [0], "n_tokens": [0], "tokens": []}], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = TokenTable()
        keys, texts, held, sequence = [], [], 0, TaskContext.get().partitionId() << 40
        for batch in batches:
            for name, ids in zip(batch.column(0).to_pylist(), text_tokens(batch.column(1), path, table), strict=True):
                texts.append(ids)
                keys.append(name)
                held += len(texts[-1])
                if held >= most_tokens:
                    yield from packed(keys, texts, sequence)
                    sequence += sum(map(len, texts)) + 1  # more than were made
                    keys, texts, held = [], [], 0
        if keys:
            yield from packed(keys, texts, sequence)

    return source.mapInArrow(run, schema)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences made of all documents."""
    return pack_texts(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id", model_path())
