"""Table selection: evaluate mapping rules against a source catalog.

A mapping is a list of rules ``(rule_type, schema pattern, table pattern,
rule_action)``.  Patterns match whole names ignoring case, with ``%`` as the
only wildcard.  An object is selected when an include or explicit rule
matches it and no exclude rule does.

Rules and catalog objects are matched without comparing every rule with every
object: each rule is keyed by its longest literal anchor (the text before the
first or after the last ``%`` of its schema or table pattern), each object is
expanded into the anchors it could satisfy, and the two sides are equi-joined
on the anchor before the full pattern is checked.  Only rules with no literal
text at all (such as ``%``/``%``) meet every object, and those do match every
object.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeport.functions.patterns import literal_prefix, literal_suffix, matches

RULE_COLUMNS = ["mapping_id", "rule_id", "rule_name", "rule_type", "schema_name", "table_name", "rule_action"]
ACTIONS = ("include", "exclude", "explicit")


@dataclass(frozen=True)
class Rule:
    """One selection rule of a mapping."""

    schema_name: str
    table_name: str
    rule_action: str = "include"
    rule_type: str = "selection"
    rule_id: str = "1"
    rule_name: str = "1"


def rules_frame(spark: SparkSession, rules: list[Rule], mapping_id: int = 1) -> DataFrame:
    """A rule list as a rules DataFrame (one mapping)."""
    rows = [
        (mapping_id, r.rule_id, r.rule_name, r.rule_type, r.schema_name, r.table_name, r.rule_action)
        for r in rules
    ]
    return spark.createDataFrame(
        rows,
        "mapping_id bigint, rule_id string, rule_name string, rule_type string, "
        "schema_name string, table_name string, rule_action string",
    )


def read_mapping(spark: SparkSession, path: str, mapping_id: int = 1) -> DataFrame:
    """The selection rules of a table-mapping JSON file.

    The file holds ``{"rules": [...]}``; each rule has rule-type, rule-id,
    rule-name, rule-action and an object-locator with schema-name and table-name.
    """
    rule = ("struct<`rule-type`:string,`rule-id`:string,`rule-name`:string,`rule-action`:string,"
            "`object-locator`:struct<`schema-name`:string,`table-name`:string>>")
    # FAILFAST: a file that is no JSON must not pass as a mapping without rules.
    file = spark.read.schema(f"rules array<{rule}>").option("multiLine", True).option("mode", "FAILFAST").json(path)
    r = file.select(F.explode("rules").alias("r"))
    return r.select(
        F.lit(mapping_id).cast("bigint").alias("mapping_id"),
        F.col("r.`rule-id`").alias("rule_id"), F.col("r.`rule-name`").alias("rule_name"),
        F.col("r.`rule-type`").alias("rule_type"),
        F.col("r.`object-locator`.`schema-name`").alias("schema_name"),
        F.col("r.`object-locator`.`table-name`").alias("table_name"),
        F.col("r.`rule-action`").alias("rule_action"),
    )


def _anchors_of_rules(rules: DataFrame) -> DataFrame:
    """Each rule with its longest literal anchor (side, kind, length, text)."""
    sp, tp = F.col("schema_name"), F.col("table_name")
    cands = F.array(
        F.struct(F.lit("sp").alias("kind"), literal_prefix(sp).alias("text")),
        F.struct(F.lit("ss").alias("kind"), literal_suffix(sp).alias("text")),
        F.struct(F.lit("tp").alias("kind"), literal_prefix(tp).alias("text")),
        F.struct(F.lit("ts").alias("kind"), literal_suffix(tp).alias("text")),
    )
    best = F.aggregate(
        cands,
        F.struct(F.lit("sp").alias("kind"), F.lit("").alias("text")),
        lambda acc, x: F.when(F.length(x["text"]) > F.length(acc["text"]), x).otherwise(acc),
    )
    return rules.withColumn("a", best).select(
        "*", F.col("a.kind").alias("a_kind"), F.length("a.text").alias("a_len"), F.col("a.text").alias("a_text")
    ).drop("a")


def _anchors_of_objects(objects: DataFrame) -> DataFrame:
    """Each object once per anchor it satisfies: every prefix and suffix of its names."""
    def expand(kind: str, name: str, suffix: bool):
        lname = F.lower(F.col(name))
        n = F.length(lname)
        return F.transform(
            F.sequence(F.lit(0), n),
            lambda k: F.struct(
                F.lit(kind).alias("a_kind"), k.alias("a_len"),
                (F.when(k == 0, F.lit("")).otherwise(F.substring(lname, -k, k)) if suffix
                 else F.substring(lname, 1, k)).alias("a_text"),
            ),
        )
    all_anchors = F.flatten(F.array(
        expand("sp", "schema_name", False), expand("ss", "schema_name", True),
        expand("tp", "table_name", False), expand("ts", "table_name", True),
    ))
    return objects.select("*", F.inline(all_anchors))


def match_rules(rules: DataFrame, objects: DataFrame) -> DataFrame:
    """Pairs (rule, object) where both patterns match; objects keep their names."""
    r = _anchors_of_rules(rules).select(
        "mapping_id", "rule_action", "a_kind", "a_len", "a_text",
        F.col("schema_name").alias("r_schema"), F.col("table_name").alias("r_table"),
    )
    o = _anchors_of_objects(objects.select("object_id", "schema_name", "table_name"))
    j = o.join(r, ["a_kind", "a_len", "a_text"])
    return j.where(
        matches(F.col("schema_name"), F.col("r_schema")) & matches(F.col("table_name"), F.col("r_table"))
    ).select("mapping_id", "rule_action", "object_id", "schema_name", "table_name")


def _base_tables(catalog: DataFrame) -> DataFrame:
    return catalog.where(F.col("table_type") == "BASE TABLE")


def _selected(rules: DataFrame, catalog: DataFrame) -> DataFrame:
    """Objects selected by each mapping's rules, before validation."""
    hits = match_rules(rules, _base_tables(catalog))
    per_obj = hits.groupBy("mapping_id", "object_id", "schema_name", "table_name").agg(
        F.bool_or(F.col("rule_action").isin("include", "explicit")).alias("inc"),
        F.bool_or(F.col("rule_action") == "exclude").alias("exc"),
    )
    return per_obj.where(F.col("inc") & ~F.col("exc")).select(
        "mapping_id", "object_id", "schema_name", "table_name"
    )


def _errors(r: DataFrame, selected: DataFrame) -> DataFrame:
    """First reason per invalid mapping, given deduplicated rules and their selection."""
    sp, tp, rt, ra = (F.col(c) for c in ("schema_name", "table_name", "rule_type", "rule_action"))
    missing = sp.isNull() | tp.isNull() | rt.isNull() | ra.isNull()
    bad_action = ~ra.isin(*ACTIONS) | ((ra == "explicit") & (sp.contains("%") | tp.contains("%")))
    flags = r.groupBy("mapping_id").agg(
        F.bool_or(missing).alias("missing_locator"),
        F.bool_or(rt != "selection").alias("unknown_rule_type"),
        F.bool_or(bad_action).alias("bad_action"),
        F.bool_or(ra.isin("include", "explicit")).alias("has_include"),
        F.count(F.lit(1)).alias("n_rules"),
        F.count_distinct("rule_id").alias("n_ids"),
        F.count_if(F.col("rule_id").isNull()).alias("n_null_ids"),
    )
    selecting = selected.select("mapping_id").distinct().withColumn("selects", F.lit(True))
    j = flags.join(selecting, "mapping_id", "left")
    # Two different rules share an id when there are more rules than ids.
    duplicate_id = F.col("n_rules") > F.col("n_ids") + F.col("n_null_ids")
    reason = (
        F.when(F.col("missing_locator"), "missing_locator")
        .when(F.col("unknown_rule_type"), "unknown_rule_type")
        .when(F.col("bad_action"), "bad_action")
        .when(duplicate_id, "duplicate_rule_id")
        .when(~F.col("has_include"), "no_include")
        .when(F.col("selects").isNull(), "empty_selection")
    )
    return j.select("mapping_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def rule_errors(rules: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per invalid mapping, the first reason it cannot run."""
    r = rules.select(*RULE_COLUMNS).dropDuplicates()
    return _errors(r, _selected(r, catalog))


def select_tables(rules: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per valid mapping, the catalog base tables its rules select.

    A valid mapping's selection depends only on its own rules, so one
    evaluation over all rules serves both the validation and the result.
    """
    r = rules.select(*RULE_COLUMNS).dropDuplicates()
    selected = _selected(r, catalog)
    invalid = _errors(r, selected).select("mapping_id")
    return selected.join(invalid, "mapping_id", "left_anti")


def scan_selected(source, rules: DataFrame) -> dict[tuple[str, str], DataFrame]:
    """Scan exactly the tables a rule list selects from a source's catalog.

    An invalid rule list (such as a rule type other than selection) or an
    empty selection is an error.
    """
    catalog = source.catalog()
    r = rules.select(*RULE_COLUMNS).dropDuplicates()
    selected = _selected(r, catalog)
    errors = _errors(r, selected).collect()
    if errors:
        raise ValueError(f"mapping {errors[0]['mapping_id']} cannot run: {errors[0]['reason']}")
    picked = sorted({(x["schema_name"], x["table_name"]) for x in selected.collect()})
    return {key: source.scan(*key) for key in picked}


MAPPING_JSON = ("rules array<struct<`rule-type`: string, `rule-id`: string, `rule-name`: string, `rule-action`: string, "
                "`object-locator`: struct<`schema-name`: string, `table-name`: string>>>")


def check_mapping_files(spark: SparkSession, path: str, catalog: DataFrame) -> DataFrame:
    """What each mapping file of a folder selects, or why it cannot run.

    One row per file: ``file_name``, ``n_rules``, ``reason`` (as in
    ``rule_errors``; 'unreadable' for a file that is not JSON with a list of
    rules) and ``n_tables``, the catalog tables it selects.  A broken file
    stops no other one.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_name").alias("file_name"), F.from_json("value", MAPPING_JSON)["rules"].alias("rules"))
    files = files.withColumn("mapping_id", F.xxhash64("file_name"))
    rule, place = F.col("r"), F.col("r.object-locator")
    rules = files.select("mapping_id", F.explode("rules").alias("r")).select(
        "mapping_id", rule["rule-id"].alias("rule_id"), rule["rule-name"].alias("rule_name"), rule["rule-type"].alias("rule_type"),
        place["schema-name"].alias("schema_name"), place["table-name"].alias("table_name"), rule["rule-action"].alias("rule_action"),
    ).dropDuplicates()
    selected = _selected(rules, catalog)
    tables = selected.groupBy("mapping_id").agg(F.count("*").alias("n"))
    found = files.join(_errors(rules, selected), "mapping_id", "left").join(tables, "mapping_id", "left")
    reason = F.when(F.col("rules").isNull(), "unreadable").when(F.size("rules") == 0, "no_include").otherwise(F.col("reason"))
    return found.select("file_name", F.when(F.col("rules").isNotNull(), F.size("rules")).cast("bigint").alias("n_rules"), reason.alias("reason"),
                        F.when(reason.isNull(), F.coalesce("n", F.lit(0))).otherwise(0).cast("bigint").alias("n_tables"))
