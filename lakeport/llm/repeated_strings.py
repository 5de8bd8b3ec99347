"""Remove every stretch of text that also occurs earlier in the corpus.

A string of `length` bytes that begins at an earlier place too is repeated, and
all of its bytes go.  To find these strings, suffixes are sorted and neighbours
compared, but not all suffixes: each string has an anchor, the gram in it with
the smallest hash, and two equal strings have it in the same place.  Only
suffixes that begin at an anchor met more than once are kept.

Each task sorts its suffixes into runs and writes them front-coded: how much a
suffix shares with the one before it, and the rest.  The runs of one hash range
are then merged by a loser tree that knows how much each run's head shares with
the last winner, so prefixes once found equal are never compared again.  Suffixes
of one anchor come out side by side, and their strings are told apart there.

A passage that very many texts share has anchors with more suffixes than one
task can hold.  These are left out of the merge.  Spark finds the earliest of
equal stretches around such an anchor, and then of equal strings in what is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeport.llm.text_arrays import blocks, map_text, mix, powers, small_batches, span_hashes, string_sums
from lakeport.session import fresh_dir

GRAM = 24
RUN_ROWS = 50_000
PART_ROWS = 100_000
#: Anchors that occur more often than this are left to Spark's aggregation, the most frequent ones first.
CROWD = 20_000
MOST_CROWDS = 1 << 20


def anchors(data: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each anchor's place and hash, and the first and last start of the strings that it stands for."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none.astype(np.uint64), none, none
    total, down = string_sums(data), powers(len(data) + 1)[1]
    start = np.arange(len(data) - GRAM + 1)
    hashes = mix((total[GRAM:] - total[:-GRAM]) * down[start])
    # The place in the lower bits makes the leftmost of equal hashes the smallest.
    least = (hashes >> np.uint64(28) << np.uint64(28)) | start.astype(np.uint64)
    width, span = length - GRAM + 1, 1
    while 2 * span <= width:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    if span < width:
        least = np.minimum(least[: span - width], least[width - span :])
    inside = np.flatnonzero(np.arange(len(least)) + length <= np.repeat(at[1:], np.diff(at))[: len(least)])
    place = (least[inside] & np.uint64((1 << 28) - 1)).astype(np.int64)
    if not len(place):
        return none, none.astype(np.uint64), none, none
    first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    return place[first], hashes[place[first]], inside[first], inside[np.append(first[1:], len(place)) - 1]


def repeated_anchors(texts: DataFrame, length: int, crowd: int) -> DataFrame:
    """`text_hash` and `anchor` for every anchor that occurs more than once in different texts or in one.

    Anchors that a task meets twice are settled there; of the others it hands on
    one row each, so a frequent one brings at most a row for each task.  `total`
    is how often an anchor occurs, on at least one row of each anchor that
    occurs more than `crowd` times; texts met by several tasks count in each.
    """
    small_batches(texts)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, owners, seen = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], set()
        for batch in batches:
            names = batch.column(0).to_numpy()
            new = np.array([n not in seen and not seen.add(n) for n in names.tolist()], bool)
            part = batch.filter(pa.array(new))
            names = names[new]
            for first, _, data, at in blocks(part.column(1)):
                place, h, _, _ = anchors(data, at, length)
                hashes.append(h)
                owners.append(names[first + np.searchsorted(at, place, "right") - 1])
        h, owner = np.concatenate(hashes), np.concatenate(owners)
        order = np.argsort(h, kind="stable")
        h, owner = h[order], owner[order]
        again = np.zeros(len(h), bool)
        again[1:] = h[1:] == h[:-1]
        known = again.copy()
        known[:-1] |= again[1:]
        # Settled rows get a key of their own; each anchor also has one row under its own hash.
        one = ~again
        times = np.diff(np.append(np.flatnonzero(one), len(h)))
        key = np.concatenate([h[one], mix(h[known] ^ owner[known].view(np.uint64))])
        out = [key.view(np.int64), np.concatenate([h[one], h[known]]).view(np.int64), np.concatenate([owner[one], owner[known]]), np.concatenate([times, np.zeros(known.sum(), np.int64)])]
        for i in range(0, len(key), 50_000):
            yield pa.RecordBatch.from_arrays([pa.array(x[i : i + 50_000]) for x in out], names=["key", "anchor", "text_hash", "times"])

    rows = texts.mapInArrow(emit, "key long, anchor long, text_hash long, times long")
    rows = rows.withColumns({"n": F.expr("count(*) over (partition by key)"), "total": F.expr("sum(times) over (partition by key)")})
    return rows.where(f"times = 0 or n > 1 or total > {crowd}").select("text_hash", "anchor", "total")


def crowded_stretches(texts: DataFrame, crowds: np.ndarray, length: int) -> DataFrame:
    """The stretches around the anchors `crowds` in `texts` (`id`, `text_hash`, `text`), for `crowded_repeats`.

    Texts are read where they lie and not shuffled.  Of equal texts a task
    leaves out those whose id is no smaller than one that it has met; others
    remain for the caller to drop.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least: dict[int, int] = {}
        for batch in batches:
            new = []
            for i, name in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                new.append(name not in least or i < least[name])
                if new[-1]:
                    least[name] = i
            part = batch.filter(pa.array(new, pa.bool_()))
            ids, names = part.column(0).to_numpy(), part.column(1).to_numpy()
            for first, _, data, at in blocks(part.column(2)):
                _, h, low, high = anchors(data, at, length)
                some = np.flatnonzero(np.isin(h, crowds))
                low, end = low[some], high[some] + length
                doc = np.searchsorted(at, low, "right") - 1
                hashes = span_hashes(data, low, end).view(np.int64)
                own = ids[first + doc], names[first + doc], low - at[doc]
                for i in range(0, len(low), 10_000):
                    few = slice(i, i + 10_000)
                    parts = pa.array([data[a:b].tobytes() for a, b in zip(low[few], end[few], strict=True)], pa.binary())
                    yield pa.RecordBatch.from_arrays([pa.array(hashes[few]), *(pa.array(x[few]) for x in own), parts], names=["hash", "id", "text_hash", "start", "bytes"])

    return texts.mapInArrow(cut, "hash long, id long, text_hash long, start long, bytes binary")


def later(rows: DataFrame) -> DataFrame:
    """The rows whose `hash` an earlier one has too; `id`, `text_hash` and `start` say what is earlier."""
    place = F.struct("id", "text_hash", "start")
    least = rows.groupBy("hash").agg(F.min(place).alias("least"), F.count("*").alias("n")).where("n > 1").drop("n")
    return rows.join(least, "hash").where(place != F.col("least"))


def crowded_repeats(stretches: DataFrame, length: int) -> DataFrame:
    """`text_hash` and `starts` of the repeated strings in stretches of any number.

    A stretch has a `hash`, its place (`id`, `text_hash`, `start`) and its
    `bytes`.  All but the first of equal ones are repeated whole; of the first
    ones every string is compared.  Both steps aggregate before they shuffle.
    """
    first = stretches.groupBy("hash").agg(F.min(F.struct("id", "text_hash", "start", "bytes")).alias("least")).select("least.*")

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, at in blocks(batch.column(3), 1 << 17):
                many = np.diff(at) - length + 1
                row = np.repeat(np.arange(end - begin), many)
                offset = np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many)
                place = at[row] + offset
                ids, names, starts = (batch.column(i).to_numpy()[begin + row] for i in range(3))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (span_hashes(data, place, place + length).view(np.int64), ids, names, starts + offset)], names=["hash", "id", "text_hash", "start"])

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, start, until = (batch.column(i).to_numpy() for i in range(3))
            order = np.argsort(names, kind="stable")
            cut = np.flatnonzero(np.append(True, names[order][1:] != names[order][:-1]))[: len(order)]
            lists = np.split(np.stack([start[order], until[order]], axis=1).astype(np.int32), cut[1:]) if len(order) else []
            yield pa.RecordBatch.from_arrays([pa.array(names[order][cut]), pa.array([x.tobytes() for x in lists], pa.binary())], names=["text_hash", "starts"])

    whole = later(stretches.select("hash", "id", "text_hash", "start", (F.length("bytes") - length + 1).alias("many")))
    single = later(first.mapInArrow(strings, "hash long, id long, text_hash long, start long"))
    found = whole.selectExpr("text_hash", "start", "start + many as until").unionAll(single.selectExpr("text_hash", "start", "start + 1 as until"))
    return found.mapInArrow(pairs, "text_hash long, starts binary")


def front_coded(rows: np.ndarray) -> tuple[np.ndarray, bytes]:
    """For sorted rows of bytes: what each shares with the one before, and all the rest joined."""
    shared = np.zeros(len(rows), np.int64)
    different = rows[1:] != rows[:-1]
    shared[1:] = np.where(different.any(axis=1), different.argmax(axis=1), rows.shape[1])
    return shared, rows[np.arange(rows.shape[1]) >= shared[:, None]].tobytes()


def decoded(shared: np.ndarray, rest: bytes, width: int) -> Iterator[tuple[int, bytes]]:
    """The rows of a run, each with what it shares with the one before."""
    last, at = b"", 0
    for n in shared.tolist():
        last = last[:n] + rest[at : at + width - n]
        at += width - n
        yield n, last


def common(a: bytes, b: bytes, known: int) -> int:
    """How many bytes a and b share from the start, of which `known` are known."""
    low, high = known, len(a)
    if a == b:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low if a[low : low + 1] != b[low : low + 1] else low + 1


def merge(runs: list[Iterator[tuple[int, bytes]]]) -> Iterator[tuple[int, int]]:
    """The runs' rows in order: the run, and what the row shares with the one before.

    A loser tree whose inner nodes hold the loser of their match.  Both sides of
    a match know what they share with the last winner; the one that shares more
    comes first, and only where they share the same are further bytes compared.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    shared, head = [0] * size, [None] * size
    for i, run in enumerate(runs):
        shared[i], head[i] = next(run, (0, None))
        shared[i] = 0

    def first(x: int, y: int) -> tuple[int, int]:
        a, b = head[x], head[y]
        if a is None or b is None:
            return (y, x) if a is None else (x, y)
        if shared[x] != shared[y]:
            return (x, y) if shared[x] > shared[y] else (y, x)
        n = common(a, b, shared[x])
        if a > b:
            x, y = y, x
        shared[y] = n
        return x, y

    tree = [0] * size
    winners = list(range(size))
    level = size
    while level > 1:
        level //= 2
        for i in range(level):
            winners[i], tree[level + i] = first(winners[2 * i], winners[2 * i + 1])
    top = winners[0]
    while head[top] is not None:
        yield top, shared[top]
        shared[top], head[top] = next(runs[top], (0, None))
        node = (size + top) // 2
        while node:
            top, tree[node] = first(top, tree[node])
            node //= 2


def repeated_starts(keys: np.ndarray, texts: np.ndarray, sizes: np.ndarray, left: np.ndarray, owners: np.ndarray, length: int) -> np.ndarray:
    """Which strings of the given stretches begin earlier as well, in a row for each run of them: stretch, first start, end.

    Stretches with equal keys have the same anchor, `left` bytes from their
    start.  `owners` has id, text hash and place, which say what is earlier.
    """
    many = sizes - length + 1
    begin = np.cumsum(sizes) - sizes
    row = np.repeat(np.arange(len(sizes)), many)
    start = np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many)
    at = begin[row] + start
    string = mix(span_hashes(texts, at, at + length) ^ mix(keys[row] + (left[row] - start).astype(np.uint64)))
    rank = np.empty(len(sizes), np.int64)
    rank[np.lexsort((owners[:, 2], owners[:, 1], owners[:, 0]))] = np.arange(len(sizes))
    order = np.lexsort((rank[row], string))
    again = np.zeros(len(row), bool)
    again[order[1:]] = string[order[1:]] == string[order[:-1]]
    at = np.flatnonzero(again)
    first = np.append(True, (at[1:] != at[:-1] + 1) | (row[at[1:]] != row[at[:-1]]))[: len(at)]
    last = np.append(first[1:], True)[: len(at)]
    return np.stack([row[at[first]], start[at[first]], start[at[last]] + 1], axis=1)


def remove_repeats(df: DataFrame, key: str = "doc_id", text: str = "text", length: int = 100, crowd: int = CROWD) -> DataFrame:
    """Each text without the bytes of strings of `length` bytes that begin earlier too.

    Earlier is a smaller key or, in one text, an earlier byte; rows without a
    key come last.  Of rows with equal texts the first is judged and the others
    go whole, if they have `length` bytes.  Different texts of one key are in an
    order of their own.  Returned are the key, `n_bytes`, `n_removed`, `n_spans`
    (runs of removed bytes) and `kept`, the remaining bytes, which may cut
    characters.  Null is an empty text; strings never reach into the next one.
    `crowd` changes only how the work is shared out: anchors that occur more
    often are not merged in one task.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, "repeats")
    body = F.coalesce(df[f"`{text}`"].cast("string"), F.lit(""))
    rows = df.select(df[f"`{key}`"].alias("key"), F.coalesce(df[f"`{key}`"].cast("long"), F.lit(2**63 - 1)).alias("id"), F.xxhash64(body).alias("text_hash"), body.alias("text"))
    crowded = F.collect_set(F.when(F.col("total") > crowd, F.struct("total", "anchor")))
    repeated_anchors(rows.select("text_hash", "text"), length, crowd).groupBy("text_hash").agg(F.collect_set("anchor").alias("anchors"), crowded.alias("crowded")).write.parquet(f"{path}/anchors")
    found = spark.read.parquet(f"{path}/anchors")
    # At most MOST_CROWDS numbers come to the driver; every anchor beyond them holds less than a millionth of all.
    most = found.select(F.explode("crowded").alias("c")).select("c.*").distinct().orderBy(F.desc("total"), "anchor").limit(MOST_CROWDS)
    crowds = np.array([r.anchor for r in most.collect()], np.int64).view(np.uint64)
    earliest = rows.groupBy("text_hash").agg(F.min("id").alias("id"))
    asked = rows.join(found.drop("crowded").join(earliest, "text_hash"), ["text_hash", "id"]).select("id", "text_hash", "anchors", "text")
    parts = max(1, -(-(found.agg(F.sum(F.size("anchors"))).first()[0] or 0) // PART_ROWS))
    right, before = length, length - GRAM
    # Two measures end a row, and each row has the number of bytes it shares; both are as wide as they must be.
    measure = np.dtype(np.uint8 if length < 256 else ">u2")
    tail = 2 * measure.itemsize
    width = 8 + right + before + tail
    share = np.dtype(np.uint8 if width < 256 else np.uint16 if width < 65536 else np.uint32)

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        """Repeated anchors that are not crowded: bytes, place, hash, first and last start, and the owner's id, hash and start."""
        for batch in batches:
            ids, names, lists = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2)
            for first, _, data, at in blocks(batch.column(3)):
                place, h, low, high = anchors(data, at, length)
                doc = np.searchsorted(at, place, "right") - 1
                edges = (np.searchsorted(doc, np.arange(len(at) - 1), side) for side in ("left", "right"))
                listed = [np.isin(h[a:b], lists[first + i].values.to_numpy().view(np.uint64)) for i, (a, b) in enumerate(zip(*edges, strict=True))]
                some = np.flatnonzero(np.concatenate([np.zeros(0, bool), *listed]) & ~np.isin(h, crowds))
                if len(some):
                    doc = doc[some]
                    yield data, place[some], h[some], low[some], high[some], np.stack([ids[first + doc], names[first + doc], low[some] - at[doc]], axis=1)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, owners, n = [], [], 0

        def flush() -> pa.RecordBatch:
            table, own = np.concatenate(held), np.concatenate(owners)
            order = np.lexsort((own[:, 2], own[:, 1], own[:, 0]))
            order = order[np.argsort(table[order].view(f"S{width}").ravel(), kind="stable")]
            table, own = table[order], own[order]
            part = (table[:, :4].copy().view(">u4").ravel().astype(np.int64) * parts) >> 32
            cut = np.append(np.flatnonzero(np.append(True, part[1:] != part[:-1])), len(part))
            out = [(int(part[a]), *front_coded(table[a:b]), own[a:b]) for a, b in zip(cut[:-1], cut[1:], strict=True)]
            return pa.RecordBatch.from_arrays([pa.array([x[0] for x in out], pa.int32()), pa.array([x[1].astype(share).tobytes() for x in out], pa.binary()), pa.array([x[2] for x in out], pa.binary()), pa.array([x[3].tobytes() for x in out], pa.binary())], names=["part", "shared", "rest", "owners"])

        for data, place, h, low, high, own in suffixes(batches):
            table = np.zeros((len(place), width), np.uint8)
            # Anchors have small hashes, so these are spread again for ranges of equal size.
            table[:, :8] = mix(h).astype(">u8").view(np.uint8).reshape(-1, 8)
            padded = np.concatenate([np.zeros(before, np.uint8), data, np.zeros(right, np.uint8)])
            ahead, back = (high + length - place)[:, None], (place - low)[:, None]
            table[:, 8 : 8 + right] = np.where(np.arange(right) < ahead, padded[before + place[:, None] + np.arange(right)], 0)
            table[:, 8 + right : -tail] = np.where(np.arange(before) < back, padded[before + place[:, None] - 1 - np.arange(before)], 0)
            table[:, -tail:] = np.concatenate([ahead, back], axis=1).astype(measure).view(np.uint8)
            held.append(table)
            owners.append(own)
            n += len(place)
            if n >= RUN_ROWS:
                yield flush()
                held, owners, n = [], [], 0
        if held:
            yield flush()

    def judge(table: pa.Table) -> pa.Table:
        shared = [np.frombuffer(x.as_py(), share).astype(np.int64) for x in table.column("shared")]
        rest = [x.as_py() for x in table.column("rest")]
        owners = [np.frombuffer(x.as_py(), np.int64).reshape(-1, 3) for x in table.column("owners")]
        heads, found = [], []
        own = np.concatenate(owners)
        offset, at = np.cumsum([0, *map(len, owners)])[:-1].tolist(), [0] * len(owners)
        current = [b""] * len(owners)

        def followed(i: int) -> Iterator[tuple[int, bytes]]:
            for n, row in decoded(shared[i], rest[i], width):
                current[i] = row
                yield n, row
                at[i] += 1  # the merge has put out this row and asks for the next

        same, members = [], []
        for run, n in merge([followed(i) for i in range(len(owners))]):
            me = offset[run] + at[run]
            if n < width:
                heads.append(current[run])
                same.append(len(members))
            members.append(me)
        members, same = np.array(members), np.array(same)
        if not len(members):
            return pa.table({"id": pa.array([], pa.int64()), "text_hash": pa.array([], pa.int64()), "starts": pa.array([], pa.binary())})
        group = np.repeat(np.arange(len(same)), np.diff(np.append(same, len(members))))
        mine = own[members]
        order = np.lexsort((mine[:, 2], mine[:, 1], mine[:, 0], group))
        mine, members = mine[order], members[order]
        first = np.append(True, group[1:] != group[:-1])
        rows = np.frombuffer(b"".join(heads), np.uint8).reshape(-1, width)
        ahead, back = rows[:, -tail:].copy().view(measure).astype(np.int64).T
        many = ahead + back - length + 1
        # All but the first of equal stretches are repeated whole; a repeated row has the first one twice.
        whole = np.flatnonzero((mine != mine[first][group]).any(axis=1))
        found.append(np.column_stack([mine[whole], mine[whole, 2] + many[group[whole]]]))
        # The first ones are compared string by string with the others of their anchor.
        keys, lone = rows[:, :8].copy().view(">u8").ravel().astype(np.uint64), np.ones(len(rows), bool)
        lone[1:] &= keys[1:] != keys[:-1]
        lone[:-1] &= keys[1:] != keys[:-1]
        chosen = np.flatnonzero(~lone)
        edges = np.flatnonzero(np.append(True, keys[chosen][1:] != keys[chosen][:-1])) if len(chosen) else np.zeros(0, int)
        cuts = [0, *(int(edges[np.searchsorted(edges, x)]) for x in range(5000, len(chosen), 5000) if x <= (edges[-1] if len(edges) else 0)), len(chosen)]
        firsts = mine[first]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            some = chosen[a:b]
            if not len(some):
                continue
            stretch = np.concatenate([rows[some, 8 + right : -tail][:, ::-1], rows[some, 8 : 8 + right]], axis=1)
            place = np.arange(before + right)
            used = (place >= before - back[some][:, None]) & (place < before + ahead[some][:, None])
            again = repeated_starts(keys[some], stretch[used], ahead[some] + back[some], back[some], firsts[some], length)
            own_rows = firsts[some][again[:, 0]]
            found.append(np.column_stack([own_rows[:, :2], own_rows[:, 2:] + again[:, 1:]]))
        starts = np.concatenate(found)
        starts = starts[np.lexsort((starts[:, 2], starts[:, 1], starts[:, 0]))]
        cut = np.flatnonzero(np.append(True, (starts[1:, :2] != starts[:-1, :2]).any(axis=1))) if len(starts) else np.zeros(0, int)
        lists = np.split(starts[:, 2:].astype(np.int32), cut[1:]) if len(cut) else []
        return pa.table({"id": starts[cut, 0], "text_hash": starts[cut, 1], "starts": pa.array([x.tobytes() for x in lists], pa.binary())})

    coded = asked.mapInArrow(runs, "part int, shared binary, rest binary, owners binary")
    starts = coded.groupBy("part").applyInArrow(judge, "id long, text_hash long, starts binary").select("text_hash", "starts")
    if len(crowds):
        around = crowded_stretches(rows.select("id", "text_hash", "text"), crowds, length)
        around.join(earliest, ["text_hash", "id"], "left_semi").write.parquet(f"{path}/stretches")
        starts = starts.unionAll(crowded_repeats(spark.read.parquet(f"{path}/stretches").select("hash", "id", "text_hash", "start", "bytes"), length))
    marks = starts.groupBy("text_hash").agg(F.collect_list("starts").alias("starts"))
    # Where one id has the same text in several rows, these are numbered; the rest needs no order.
    single = rows.groupBy("text_hash", "id").agg(F.count("*").alias("n")).where("n > 1").isEmpty()
    copy = F.col("id") != F.col("first_id")
    joined = rows.join(earliest.withColumnRenamed("id", "first_id").join(marks, "text_hash", "left"), "text_hash")
    joined = joined.withColumn("copy", copy if single else copy | (F.expr("row_number() over (partition by text_hash, id order by id)") > 1))

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, spans, kept = [], [], []
            copies, texts, lists = batch.column(1), batch.column(2), batch.column(3)
            for i in range(len(batch)):
                data = texts[i].as_py().encode()
                if copies[i].as_py() and len(data) >= length:
                    removed.append(len(data))
                    spans.append(1)
                    kept.append(b"")
                    continue
                if not lists[i].is_valid:
                    removed.append(0)
                    spans.append(0)
                    kept.append(data)
                    continue
                depth = np.zeros(len(data) + 1, np.int64)
                starts = np.concatenate([np.frombuffer(x.as_py(), np.int32) for x in lists[i].values]).reshape(-1, 2)
                np.add.at(depth, starts[:, 0], 1)
                np.add.at(depth, starts[:, 1] + length - 1, -1)
                gone = np.cumsum(depth[:-1]) > 0
                removed.append(int(gone.sum()))
                spans.append(int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1])))
                kept.append(np.frombuffer(data, np.uint8)[~gone].tobytes())
            sizes = pa.array([len(x.as_py().encode()) for x in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())], names=["key", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = rows.schema["key"].dataType.simpleString()
    done = joined.select("key", "copy", "text", "starts").mapInArrow(cut_out, f"key {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
    return done.withColumnRenamed("key", key)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and spans removed from each document as repeats of 100 bytes, and a digest of what stays."""
    cleaned = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
