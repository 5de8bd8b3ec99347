"""Schema evolution across loads of one table.

New columns are added (NULL in older loads), lossless widenings are applied
(byte to short to integer to long; float to double), dropped columns are kept
and marked deprecated, and any other type change is a conflict.  Column names
match ignoring case and keep the spelling of their first appearance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeport.operators import ledger as L

# Widening chains: each type widens losslessly to any type after it.
WIDENING_CHAINS = (("byte", "short", "integer", "long"), ("float", "double"))

_RANK = {t: (c, i) for c, chain in enumerate(WIDENING_CHAINS) for i, t in enumerate(chain)}


def widens(old: str, new: str) -> bool:
    """True when ``new`` holds every value of ``old`` (and differs from it)."""
    a, b = _RANK.get(old), _RANK.get(new)
    return a is not None and b is not None and a[0] == b[0] and b[1] > a[1]


class SchemaConflict(ValueError):
    """A type change between loads that is not a lossless widening."""


def merge_schemas(schemas: list[T.StructType]) -> T.StructType:
    """One schema for loads in order: added, widened, deprecated columns."""
    order: list[str] = []
    fields: dict[str, T.StructField] = {}
    for s in schemas:
        for f in s.fields:
            key = f.name.lower()
            if key not in fields:
                order.append(key)
                fields[key] = T.StructField(f.name, f.dataType, True, dict(f.metadata))
                continue
            cur = fields[key]
            if cur.dataType == f.dataType:
                continue
            old, new = cur.dataType.typeName(), f.dataType.typeName()
            if widens(old, new):
                fields[key] = T.StructField(cur.name, f.dataType, True, dict(cur.metadata))
            elif not widens(new, old):
                raise SchemaConflict(f"column {cur.name}: {cur.dataType.simpleString()} "
                                     f"cannot change to {f.dataType.simpleString()}")
            else:
                raise SchemaConflict(f"column {cur.name}: {old} cannot narrow to {new}")
    newest = {f.name.lower() for f in schemas[-1].fields}
    out = []
    for key in order:
        f = fields[key]
        meta = dict(f.metadata)
        if key not in newest:
            meta["deprecated"] = True
        out.append(T.StructField(f.name, f.dataType, True, meta))
    return T.StructType(out)


def conform_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns from ``df``: cast present ones, NULL for absent."""
    present = {c.lower(): c for c in df.columns}
    cols = []
    for f in schema.fields:
        src = present.get(f.name.lower())
        c = F.col(f"`{src}`").cast(f.dataType) if src is not None else F.lit(None).cast(f.dataType)
        cols.append(c.alias(f.name, metadata=f.metadata))
    return df.select(*cols)


def evolve_union(loads: list[DataFrame]) -> DataFrame:
    """Present loads with different schemas as one table (loads oldest first).

    Type changes are checked before anything is combined.
    """
    merged = merge_schemas([d.schema for d in loads])
    out = conform_to(loads[0], merged)
    for d in loads[1:]:
        out = out.unionByName(conform_to(d, merged))
    return out


_FIELDS = "struct<fields:array<struct<name:string,type:string>>>"


def _load_columns(ledger: DataFrame) -> DataFrame:
    """Published loads with a schema, exploded to (table, seq, run, pos, name, type)."""
    pub = L.published_loads(ledger).where(F.col("schema_json").isNotNull())
    parsed = pub.select(
        *L.TABLE, "run_id", "seq",
        F.from_json("schema_json", _FIELDS).alias("s"),
    )
    return parsed.select(
        *L.TABLE, "run_id", "seq", F.posexplode("s.fields").alias("pos", "f")
    ).select(
        *L.TABLE, "run_id", "seq", "pos",
        F.col("f.name").alias("name"), F.lower("f.name").alias("key"),
        F.col("f.type").alias("type"),
    ).dropDuplicates([*L.TABLE, "seq", "key"])


def _chain_cols(type_col):
    """(chain id, rank) of a type in the widening chains, NULL when in none."""
    chain = F.lit(None).cast("int")
    rank = F.lit(None).cast("int")
    for c, names in enumerate(WIDENING_CHAINS):
        for i, t in enumerate(names):
            chain = F.when(type_col == t, F.lit(c)).otherwise(chain)
            rank = F.when(type_col == t, F.lit(i)).otherwise(rank)
    return chain, rank


def _type_of(chain_col, rank_col):
    out = F.lit(None).cast("string")
    for c, names in enumerate(WIDENING_CHAINS):
        for i, t in enumerate(names):
            out = F.when((chain_col == c) & (rank_col == i), F.lit(t)).otherwise(out)
    return out


def _walk(ledger: DataFrame) -> DataFrame:
    """Each (table, column, load) with the column's current type before the load.

    The current type starts as the first load's type.  If that type is in a
    widening chain, later types of the same chain with a higher rank replace
    it, so the current type is the highest rank seen so far; otherwise it
    never changes.
    """
    cols = _load_columns(ledger)
    chain, rank = _chain_cols(F.col("type"))
    cols = cols.withColumn("chain", chain).withColumn("rank", rank)
    w = Window.partitionBy(*L.TABLE, "key").orderBy("seq")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    first_type = F.first("type").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    first_chain = F.first("chain").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    same_chain_rank = F.when(F.col("chain") == F.col("first_chain"), F.col("rank"))
    walked = (
        cols.withColumn("first_type", first_type)
        .withColumn("first_chain", first_chain)
        .withColumn("first_name", F.first("name").over(
            w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        .withColumn("scr", same_chain_rank)
        .withColumn("max_rank_before", F.max("scr").over(before))
        .withColumn("row_no", F.row_number().over(w))
    )
    current = F.when(
        F.col("first_chain").isNull() | (F.col("row_no") == 1), F.col("first_type")
    ).otherwise(_type_of(F.col("first_chain"), F.col("max_rank_before")))
    walked = walked.withColumn("current", current)
    is_widening = (
        F.col("first_chain").isNotNull() & (F.col("chain") == F.col("first_chain"))
        & (F.col("rank") > F.col("max_rank_before"))
    )
    conflict = (F.col("row_no") > 1) & (F.col("type") != F.col("current")) & ~F.coalesce(is_widening, F.lit(False))
    return walked.withColumn("is_conflict", conflict)


def evolve_schema(ledger: DataFrame) -> DataFrame:
    """Per table and column: evolved type, first and last load, deprecated, conflict."""
    w = _walk(ledger)
    chain_max = F.max(F.when(F.col("chain") == F.col("first_chain"), F.col("rank")))
    per_col = w.groupBy(*L.TABLE, "key").agg(
        F.min_by("name", "seq").alias("column_name"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.min_by("pos", "seq").alias("first_pos"),
        F.first("first_type").alias("first_type"),
        F.first("first_chain").alias("first_chain"),
        chain_max.alias("top_rank"),
        F.bool_or("is_conflict").alias("conflict"),
    )
    newest = L.published_loads(ledger).where(F.col("schema_json").isNotNull()).groupBy(*L.TABLE).agg(
        F.max("seq").alias("newest_seq")
    )
    data_type = F.when(F.col("first_chain").isNull(), F.col("first_type")).otherwise(
        _type_of(F.col("first_chain"), F.col("top_rank"))
    )
    pos = F.row_number().over(Window.partitionBy(*L.TABLE).orderBy("first_seq", "first_pos"))
    return per_col.join(newest, L.TABLE).select(
        *L.TABLE, "column_name",
        pos.cast("int").alias("position"),
        data_type.alias("data_type"),
        "first_seq", "last_seq",
        (F.col("last_seq") < F.col("newest_seq")).alias("deprecated"),
        "conflict",
    )


def schema_conflicts(ledger: DataFrame) -> DataFrame:
    """Type changes between loads that are not lossless widenings."""
    w = _walk(ledger).where("is_conflict")
    return (
        w.groupBy(*L.TABLE, "key", F.col("current").alias("from_type"), F.col("type").alias("to_type"))
        .agg(F.min_by(F.struct("first_name", "seq", "run_id"), "seq").alias("c"))
        .select(
            *L.TABLE, F.col("c.first_name").alias("column_name"), "from_type", "to_type",
            F.col("c.seq").alias("seq"), F.col("c.run_id").alias("run_id"),
        )
    )
