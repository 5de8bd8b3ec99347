"""Link all texts whose sets of word shingles have a Jaccard similarity above a threshold.

The join is exact.  Texts with the same set are taken as one.  The others are
put into small groups of likely similar ones, by their least shingle hash, and a
matrix of tokens and groups says which shingles the texts of each group have
together.  Two groups are compared only if the matrix shows enough shared
tokens; then each text of one is held against the other group's token union, and
only where that bound leaves a chance are the group's texts opened.

The matrix needs only a part of each set: texts that are similar enough share
some of their rarest tokens.  Counts of frequent shingles, taken from all texts,
put passages that many documents share last, so they bring few groups together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeport.llm.components import connected_components
from lakeport.llm.text_arrays import NOT_SPACE, HashSet, Words, blocks, map_text, mix, shingle_hashes, small_batches
from lakeport.session import fresh_dir

SHARED = 4  # tokens that the chosen parts of two similar texts have in common at least
GROUP_TOKENS = 4096


def shingle_sets(column: pa.Array, k: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles of k words, sorted; one of all its words if it has fewer."""
    for _, _, data, at in blocks(column):
        words = Words(data, at, NOT_SPACE)
        hashes = words.hashes()
        shingles = shingle_hashes(hashes, k)
        for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
            if b - a >= k:
                yield np.unique(shingles[a : b - k + 1])
            elif b > a:
                yield shingle_hashes(hashes[a:b], k)[:1]
            else:
                yield np.zeros(0, np.uint64)


def frequent_shingles(df: DataFrame, text: str, k: int, size: int = 1 << 17, per_task: int = 1 << 16) -> tuple[np.ndarray, np.ndarray]:
    """The shingles that most texts have, at most `size` of them, sorted, and their rough numbers of texts.

    Every task counts the shingles of all its texts and hands on those it met
    more than once, at most `per_task` of them.
    """
    small_batches(df)

    def merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        keys, back = np.unique(np.concatenate(keys), return_inverse=True)
        return keys, np.bincount(back, np.concatenate(counts), len(keys)).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, new, waiting = np.zeros(0, np.uint64), np.zeros(0, np.int64), [], 0
        for batch in batches:
            sets = np.concatenate(list(shingle_sets(batch.column(0), k)) or [known[:0]])
            new.append(sets)
            waiting += len(sets)
            if waiting > 2_000_000:
                known, n = merged([known, *new], [n, np.ones(waiting)])
                if len(known) > 4_000_000:
                    known, n = known[n > 1], n[n > 1]
                new, waiting = [], 0
        known, n = merged([known, *new], [n, np.ones(waiting)])
        top = np.flatnonzero(n > 1)
        if len(top) > per_task:
            top = top[np.argpartition(-n[top], per_task)[:per_task]]
        yield pa.RecordBatch.from_arrays([pa.array(known[top].view(np.int64)), pa.array(n[top])], names=["token", "n"])

    found = df.select(df[f"`{text}`"].cast("string").alias("t")).mapInArrow(count, "token long, n long")
    top = found.groupBy("token").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "token").limit(size).toArrow()
    keys, n = top.column("token").to_numpy().view(np.uint64), top.column("n").to_numpy()
    order = np.argsort(keys)
    return keys[order], n[order]


def least_overlap(n: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Tokens that a text with n must share with any that is similar enough."""
    return -(-n * percent // 100)


def describe(df: DataFrame, text: str, k: int, percent: int, keep: list[str]) -> DataFrame:
    """Size, fingerprint, group hash and rarest tokens of each text's shingle set."""
    keys, counts = frequent_shingles(df, text, k)
    frequent = df.sparkSession.sparkContext.broadcast((HashSet(keys), counts))

    def compute(column: pa.Array) -> list:
        table, counts = frequent.value
        sizes, prints, least, tokens = [], [], [], []
        for s in shingle_sets(column, k):
            n = len(s)
            sizes.append(n)
            prints.append(int(mix(mix(s).sum(keepdims=True) + np.uint64(n)).view(np.int64)[0]))
            least.append(int(s[:1].view(np.int64)[0]) if n else None)
            at, which = table.find(s)
            order = np.zeros(n, np.int64)
            order[at] = counts[which]
            chosen = min(n, n - least_overlap(n, percent) + SHARED)
            tokens.append((s[np.argsort(order, kind="stable")[:chosen]] if len(at) else s[:chosen]).view(np.int64))
        return [sizes, prints, least, tokens]

    fields = [T.StructField("n", T.LongType()), T.StructField("set", T.LongType()), T.StructField("least", T.LongType()), T.StructField("tokens", T.ArrayType(T.LongType()))]
    return map_text(df, text, compute, fields, keep)


def matches(a: list[np.ndarray], b: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Pairs of a set of a and a similar set of b, by their places; sets are sorted token arrays."""
    members = np.concatenate(b)
    owner = np.repeat(np.arange(len(b)), [len(x) for x in b])
    order = np.argsort(members, kind="stable")
    members, owner = members[order], owner[order]
    sizes = np.array([len(x) for x in b])
    for i, query in enumerate(a):
        left, right = np.searchsorted(members, query, "left"), np.searchsorted(members, query, "right")
        # What the text shares with the union of all texts of the group bounds what it shares with any of them.
        if np.count_nonzero(right > left) < least_overlap(len(query), percent):
            continue
        many = right - left
        place = np.repeat(left - np.concatenate([[0], np.cumsum(many)[:-1]]), many) + np.arange(many.sum())
        both = np.bincount(owner[place], minlength=len(sizes))
        for j in np.flatnonzero(100 * both >= percent * (len(query) + sizes - both)).tolist():
            yield i, j


def compare_groups(a: tuple[list, list, list], b: tuple[list, list, list], percent: int) -> tuple[list[tuple[int, int]], dict[int, int]]:
    """Links between the texts of two groups, as few as join what belongs together, and how many texts each has in the other group.

    A group is a list of set fingerprints, one of the number of texts with each
    set, and one of sorted token arrays.  All links are counted, but what is
    linked within either group, which is compared with itself elsewhere, needs
    one link to the other group only.
    """
    root = {name: name for name in [*a[0], *b[0]]}

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    same = a[0] == b[0]
    if not same:
        for group in (a, b):
            if len(group[0]) > 1:
                for i, j in matches(group[2], group[2], percent):
                    root[find(group[0][i])] = find(group[0][j])
    links, counts = [], dict.fromkeys(root, 0)
    for i, j in matches(a[2], b[2], percent):
        if same and i == j:
            continue
        counts[a[0][i]] += b[1][j]
        if not same:
            counts[b[0][j]] += a[1][i]
        x, y = find(a[0][i]), find(b[0][j])
        if x != y:
            root[x] = y
            links.append((a[0][i], b[0][j]))
    return links, {name: n for name, n in counts.items() if n}


def similar_texts(df: DataFrame, key: str, text: str = "text", k: int = 5, percent: int = 80) -> DataFrame:
    """Classes of texts that are linked, directly or by others, by a Jaccard similarity of `percent` or more.

    One row for each row of df: `key` as there, `row_key` (a hash of key and
    text), `n_shingles` (the set's size) and `class`, equal for linked texts.
    Words are runs without white space, in any case of A-Z.  A text with fewer
    than k words has all of them as its one shingle.  Null and empty texts have
    an empty set and a null class: they are linked with nothing.  Repeated rows
    are in one class.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, "similar")
    source = df.select(df[f"`{key}`"].alias("__id"), df[f"`{text}`"].cast("string").alias("__text")).withColumn("__row", F.xxhash64("__id", "__text"))
    describe(source, "__text", k, percent, ["__id", "__row"]).write.parquet(f"{path}/sets")
    rows = spark.read.parquet(f"{path}/sets")

    # One row for each distinct set, in groups of a bounded number of tokens.
    distinct = rows.where("n > 0").groupBy("set").agg(F.min("__row").alias("row"), F.first("n").alias("n"), F.first("least").alias("least"), F.count("*").alias("copies"))
    large = distinct.groupBy("least").agg(F.sum("n").alias("all")).where(F.col("all") > GROUP_TOKENS)
    part = F.coalesce(F.pmod(F.xxhash64("set"), F.ceil(F.col("all") / GROUP_TOKENS)), F.lit(0))
    distinct.join(large, "least", "left").select("set", "row", "n", "copies", F.xxhash64("least", part).alias("group")).write.parquet(f"{path}/groups")
    groups = spark.read.parquet(f"{path}/groups")

    # The matrix of tokens and groups, and the groups that it brings together.
    chosen = rows.select(F.col("__row").alias("row"), "set", "tokens").join(groups, ["row", "set"])
    need = F.least(F.lit(SHARED), F.ceil(F.col("n") * percent / 100))
    tokens = chosen.select(F.explode("tokens").alias("token"), "group", "n", need.alias("need"))
    matrix = tokens.groupBy("token", "group").agg(F.min("n").alias("low"), F.max("n").alias("high"), F.min("need").alias("need"))
    a, b = matrix.alias("a"), matrix.alias("b")
    near = (F.col("a.low") * percent <= F.col("b.high") * 100) & (F.col("b.low") * percent <= F.col("a.high") * 100)
    shared = a.join(b, (F.col("a.token") == F.col("b.token")) & (F.col("a.group") < F.col("b.group")) & near)
    pairs = shared.groupBy(F.col("a.group").alias("a"), F.col("b.group").alias("b")).agg(F.count("*").alias("tokens"), F.min(F.least("a.need", "b.need")).alias("need"))
    own = groups.groupBy("group").agg(F.count("*").alias("texts")).where("texts > 1").select(F.col("group").alias("a"), F.col("group").alias("b"))
    pairs.where("tokens >= need").select("a", "b").unionAll(own).write.parquet(f"{path}/pairs")
    pairs = spark.read.parquet(f"{path}/pairs")

    # The whole sets of the groups in question, made again from the texts.
    asked = pairs.select(F.explode(F.array("a", "b")).alias("group")).distinct()
    wanted = groups.join(asked, "group").select(F.col("row").alias("__row"), "set", "copies", "group")
    texts = source.select("__row", "__text").join(wanted, "__row")
    whole = map_text(texts, "__text", lambda column: [[s.view(np.int64) for s in shingle_sets(column, k)]], [T.StructField("tokens", T.ArrayType(T.LongType()))], ["set", "copies", "group"])
    whole.groupBy("group").agg(F.collect_list(F.struct("set", "copies", "tokens")).alias("texts")).write.parquet(f"{path}/opened")
    opened = spark.read.parquet(f"{path}/opened")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def group(column: pa.Array, i: int) -> tuple[list, list, list]:
            rows = column[i].values
            sets = rows.field("set").to_pylist()
            lists = rows.field("tokens")
            return sets, rows.field("copies").to_pylist(), [lists[j].values.to_numpy().view(np.uint64) for j in range(len(sets))]

        for batch in batches:
            out = []  # links, and in rows without a second set how many links the first one has
            for i in range(len(batch)):
                links, counts = compare_groups(group(batch.column(0), i), group(batch.column(1), i), percent)
                out += [(u, v, 0) for u, v in links] + [(u, None, n) for u, n in counts.items()]
            yield pa.RecordBatch.from_arrays([pa.array([x[j] for x in out], pa.int64()) for j in range(3)], names=["u", "v", "links"])

    sides = pairs.join(opened.select(F.col("group").alias("a"), F.col("texts").alias("left")), "a").join(opened.select(F.col("group").alias("b"), F.col("texts").alias("right")), "b")
    sides.select("left", "right").mapInArrow(compare, "u long, v long, links long").write.parquet(f"{path}/links")
    found = spark.read.parquet(f"{path}/links")
    classes = connected_components(found.where("v is not null").select("u", "v"))
    links = found.where("v is null").groupBy(F.col("u").alias("set")).agg(F.sum("links").alias("links"))
    sets = groups.select("set", "copies").join(links, "set", "left").join(classes.withColumnRenamed("node", "set"), "set", "left")
    joined = rows.select("__id", "__row", "n", "set").join(sets, "set", "left")
    n_links = F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0))
    return joined.select(F.col("__id").alias(key), F.col("__row").alias("row_key"), F.col("n").alias("n_shingles"), n_links.alias("n_links"), F.when(F.col("n") > 0, F.coalesce("component", "set")).alias("class"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of four-word shingles and the smallest id it is linked to at a similarity of 0.85."""
    found = similar_texts(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id", k=4, percent=85)
    first = found.where(F.col("class").isNotNull()).groupBy("class").agg(F.min("doc_id").alias("first"))
    return found.join(first, "class", "left").select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id"), "n_links")
