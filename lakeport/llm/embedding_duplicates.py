"""Link all vectors of an embedding table that have a high cosine similarity.

Every vector becomes an int8 code with a scale and the exact length of what the
rounding took away.  Codes are compared in tiles, each a product of two integer
matrices.  The rounding lengths bound how far a pair's cosine can be from that of
its codes, so most pairs are settled by the codes alone.  Vectors with a pair in
doubt meet once more, in full precision.

Which vectors meet at all is decided by the largest coordinates of their codes
after a fixed rotation: each vector goes into several cells, each named after two
of these coordinates and their signs.  That depends on the two vectors alone, so
a pair found in a small table is found in every larger one.  A pair of 64
dimensions just at a cosine of 0.95 meets in one of its cells with a probability
of about 0.999; the closer the pair, the surer.  Cells of more than `CELL_ROWS`
vectors are cut into tiles, and all pairs in a cell are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeport.llm.components import connected_components
from lakeport.session import fresh_dir

CELL_ROWS = 8192
COORDINATES = 2
#: Cells per vector by the number of coordinates that name a cell.
COPIES = (1, 4, 16)
WINDOW = 8
BLOCK_ROWS = 256
ROUNDING = 1e-6  # covers what single precision adds to the bounds

CODED = "node long, dims int, code binary, scale float, error float"
PLACED = "dims int, cell long, node long, copies long, code binary, scale float, error float"


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Int8 codes of the rows' directions, their scales, and upper bounds of the lengths of the rounding errors."""
    unit = unit_vectors(vectors)
    scale = (np.abs(unit).max(1) / 127).astype(np.float32)
    code = np.clip(np.rint(unit / scale[:, None]), -127, 127).astype(np.int8)
    error = np.sqrt(((unit - code * scale[:, None].astype(np.float64)) ** 2).sum(1))
    return code, scale, np.nextafter(error.astype(np.float32), np.float32(2))


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """The rows at length 1, in double precision."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(1, keepdims=True))


def rotation(dims: int) -> np.ndarray:
    """A fixed orthogonal matrix of whole numbers: two rounds of random signs and a Hadamard transform."""
    size = 1 << (dims - 1).bit_length()
    hadamard = np.ones((1, 1))
    while len(hadamard) < size:
        hadamard = np.block([[hadamard, hadamard], [hadamard, -hadamard]])
    signs = np.random.default_rng(7).choice([-1.0, 1.0], (2, size))
    return ((signs[0][:, None] * hadamard) @ (signs[1][:, None] * hadamard))[:dims]


def coordinates_for(_vectors: int, dims: int) -> int:
    """How many coordinates name a cell.  However many vectors there are, their number must not decide which pairs meet."""
    return min(COORDINATES, dims)


def cells(code: np.ndarray, m: int) -> np.ndarray:
    """The cells of each code: its best sets of m large coordinates.  Whole numbers make them equal everywhere."""
    if m == 0:
        return np.zeros((len(code), 1), np.int64)
    turned = code.astype(np.float64) @ rotation(code.shape[1])
    window = min(WINDOW, turned.shape[1])
    m = min(m, window)
    top = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :window]
    value = np.take_along_axis(turned, top, 1)
    names = 2 * top + (value > 0)
    sets = np.array(list(combinations(range(window), m)))
    best = np.argsort(-np.abs(value)[:, sets].sum(2), axis=1, kind="stable")[:, : COPIES[m]]
    named = np.sort(names[:, sets], axis=2) @ (2 * turned.shape[1]) ** np.arange(m)
    return np.take_along_axis(named, best, 1)


def merge(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Labels (the least place of each class) after classes of linked places i and j become one."""
    while True:
        a, b = label[i], label[j]
        apart = a != b
        if not apart.any():
            return label
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label != label[label]).any():
            label = label[label]


def close_pairs(code: np.ndarray, scale: np.ndarray, error: np.ndarray, a: np.ndarray, b: np.ndarray, least: float) -> Iterator[tuple]:
    """Places (i, j) of pairs between a and b that may be close enough, each pair once, and whether that is sure."""
    numbers = code.astype(np.float32)  # products of int8 codes are exact in single precision up to 1040 dimensions
    right, width = numbers[b].T, 2 * error.max() + error.max() ** 2 + ROUNDING
    for first in range(0, len(a), BLOCK_ROWS):
        rows = a[first : first + BLOCK_ROWS]
        near = (numbers[rows] @ right) * scale[b]
        i, j = np.nonzero(near >= ((least - width) / scale[rows])[:, None])
        cosine = near[i, j].astype(np.float64) * scale[rows[i]]
        i, j = rows[i], b[j]
        bound = error[i] + error[j] + error[i].astype(np.float64) * error[j] + ROUNDING
        kept = (cosine + bound >= least) & ((i < j) if a is b else True)
        yield i[kept], j[kept], (cosine - bound >= least)[kept]


def met_before(own: np.ndarray, i: np.ndarray, j: np.ndarray, cell: int) -> np.ndarray:
    """Which pairs share a cell of a smaller name, where they are counted."""
    found = np.zeros(len(i), bool)
    left, right = np.where(own < cell, own, -1), np.where(own < cell, own, -2)
    for k in range(own.shape[1]):
        found |= (left[i, k, None] == right[j]).any(1)
    return found


def compare_tile(tile: pa.Table, m: int, least: float) -> pa.Table:
    """Links of a tile's vectors: their number, a place in their class, and who has a pair in doubt.

    With a column `vector` the tile holds those in doubt again, and only pairs
    in doubt are settled.
    """
    exact = "vector" in tile.column_names
    n, dims, cell = tile.num_rows, tile["dims"][0].as_py(), tile["cell"][0].as_py()
    code = np.frombuffer(b"".join(tile["code"].to_pylist()), np.int8).reshape(n, dims)
    node, copies, part, scale, error = (tile[c].to_numpy() for c in ("node", "copies", "part", "scale", "error"))
    low, high = tile["low"][0].as_py(), tile["high"][0].as_py()
    a = np.flatnonzero(part == low)
    b = a if low == high else np.flatnonzero(part == high)
    links, label, doubt, own = np.zeros(n), np.arange(n), np.zeros(n, bool), cells(code, m)
    if exact:
        unit = unit_vectors(np.array(tile["vector"].to_pylist(), np.float64))
    for i, j, sure in close_pairs(code, scale, error, a, b, least) if len(a) and len(b) else ():
        new = ~met_before(own, i, j, cell)
        i, j, sure = i[new], j[new], sure[new]
        if exact:
            i, j = i[~sure], j[~sure]
            linked = np.concatenate([np.zeros(0, bool), *(np.einsum("ij,ij->i", unit[i[k : k + 16384]], unit[j[k : k + 16384]]) >= least for k in range(0, len(i), 16384))])
        else:
            doubt[i[~sure]] = doubt[j[~sure]] = True
            linked = sure
        i, j = i[linked], j[linked]
        links += np.bincount(i, copies[j], n) + np.bincount(j, copies[i], n)
        label = merge(label, i, j)
    some = np.flatnonzero((links > 0) | doubt)
    kept = tile.select(["dims", "cell", "low", "high", "part", "copies", "code", "scale", "error"]).take(some)
    made = {"node": node[some], "links": links[some].astype(np.int64), "root": node[label[some]], "doubt": doubt[some]}
    return pa.table(made | dict(zip(kept.column_names, kept.columns, strict=True)))


COMPARED = "node long, links long, root long, doubt boolean, dims int, cell long, low int, high int, part int, copies long, code binary, scale float, error float"


def similar_vectors(df: DataFrame, key: str, vector: str = "embedding", least: float = 0.95) -> DataFrame:
    """Each row's number of links and the smallest key that it is linked to, directly or by others.

    One row for each row of df: `key` as there, `n_links` (other rows with a
    cosine of `least` or more, in double precision) and `component`.  Equal
    vectors are compared as one and counted as many.  Vectors that are null,
    empty, zero or hold a null, NaN or infinity have no links and are their own
    component, and so are vectors of different lengths to each other.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, "vectors")
    usable = "size(v) > 0 and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(v, x -> x != 0)"
    rows = df.select(df[f"`{key}`"].alias("__key"), df[f"`{vector}`"].alias("v")).withColumn("node", F.when(F.expr(usable), F.xxhash64(F.size("v"), "v")))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, lists = batch.column(0).to_numpy(), batch.column(1)
            sizes, values = np.diff(lists.offsets.to_numpy()), lists.flatten().to_numpy()
            ends = np.cumsum(sizes)
            for dims in np.unique(sizes).tolist():
                which = np.flatnonzero(sizes == dims)
                code, scale, error = quantise(values[(ends[which] - dims)[:, None] + np.arange(dims)])
                flat = pa.FixedSizeBinaryArray.from_buffers(pa.binary(dims), len(which), [None, pa.py_buffer(code.tobytes())])
                yield pa.RecordBatch.from_arrays([pa.array(nodes[which]), pa.array(np.full(len(which), dims, np.int32)), flat.cast(pa.binary()), pa.array(scale), pa.array(error)], names=["node", "dims", "code", "scale", "error"])

    coded = rows.where("node is not null").select("node", "v").mapInArrow(encode, CODED)
    coded.groupBy("node").agg(F.count("*").alias("copies"), *[F.first(c).alias(c) for c in ("dims", "code", "scale", "error")]).write.parquet(f"{path}/codes")
    codes = spark.read.parquet(f"{path}/codes")
    size = codes.agg(F.count("*"), F.max("dims")).first()
    m = coordinates_for(size[0], size[1] or 1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch.column(0).to_numpy()
            for d in np.unique(dims).tolist():
                some = batch.take(pa.array(np.flatnonzero(dims == d)))
                own = cells(np.frombuffer(b"".join(some.column(3).to_pylist()), np.int8).reshape(-1, d), m)
                many = some.take(pa.array(np.repeat(np.arange(len(own)), own.shape[1])))
                yield pa.RecordBatch.from_arrays([many.column(0), pa.array(own.ravel()), *many.columns[1:]], names=["dims", "cell", *many.schema.names[1:]])

    placed = codes.select("dims", "node", "copies", "code", "scale", "error").mapInArrow(place, PLACED)
    # A cell of many vectors is cut into parts, and every two of them make a tile.
    full = placed.groupBy("dims", "cell").agg(F.ceil(F.count("*") / CELL_ROWS).cast("int").alias("parts")).where("parts > 1")
    cut = placed.join(full, ["dims", "cell"], "left").withColumn("parts", F.coalesce("parts", F.lit(1))).withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    tiles = cut.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
    tile = ["dims", "cell", "low", "high"]
    tiles.drop("parts", "other").groupBy(*tile).applyInArrow(lambda t: compare_tile(t, m, least), COMPARED).write.parquet(f"{path}/compared")
    compared = spark.read.parquet(f"{path}/compared")

    doubtful = compared.where("doubt").drop("links", "root", "doubt")
    asked = rows.join(doubtful.select("node").distinct(), "node", "left_semi").groupBy("node").agg(F.first("v").alias("vector"))
    again = doubtful.join(asked, "node").groupBy(*tile).applyInArrow(lambda t: compare_tile(t, m, least), COMPARED)
    again.write.parquet(f"{path}/settled")
    found = compared.unionByName(spark.read.parquet(f"{path}/settled")).where("links > 0")

    classes = connected_components(found.select(F.col("node").alias("u"), F.col("root").alias("v"))).withColumnRenamed("component", "class")
    nodes = rows.where("node is not null").groupBy("node").agg(F.min("__key").alias("first"), F.count("*").alias("copies"))
    nodes = nodes.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(classes, "node", "left").withColumn("class", F.coalesce("class", "node"))
    least_key = nodes.groupBy("class").agg(F.min("first").alias("component"))
    nodes = nodes.join(least_key, "class").select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component")
    return rows.join(nodes, "node", "left").select(F.col("__key").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "__key").alias("component"))


def vector_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's number of links at a cosine of 0.95, its component, and whether it is the one to keep."""
    found = similar_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id")
    return found.select("vec_id", "n_links", F.col("component").alias("component_id"), (F.col("vec_id") == F.col("component")).alias("kept"))
