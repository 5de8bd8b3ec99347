"""Selection rules match whole names, any case, with % as the only wildcard."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakeport.functions.patterns import python_match
from lakeport.sources import selection as S

CATALOG = [
    (1, "dbo", "raw_src", "BASE TABLE"),
    (2, "dbo", "rawXsrc", "BASE TABLE"),
    (3, "dbo", "raw_src_old", "BASE TABLE"),
    (4, "sales", "raw_src", "BASE TABLE"),
    (5, "DBO", "RAW_SRC", "BASE TABLE"),
    (6, "dbo", "raw_src ", "BASE TABLE"),
    (7, "dbo", "raw_view", "VIEW"),
]
CATALOG_SCHEMA = "object_id bigint, schema_name string, table_name string, table_type string"


def _catalog(spark, rows=CATALOG):
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def _selected(spark, rules, rows=CATALOG):
    df = S.select_tables(S.rules_frame(spark, rules), _catalog(spark, rows))
    return sorted(r.object_id for r in df.collect())


def test_exact_rule_selects_only_that_table(spark):
    assert _selected(spark, [S.Rule("dbo", "raw_src")]) == [1, 5]


def test_underscore_is_literal_and_exclude_wins(spark):
    rules = [S.Rule("dbo", "raw%", rule_id="1"), S.Rule("dbo", "%old", "exclude", rule_id="2")]
    assert _selected(spark, rules) == [1, 2, 5, 6]


def test_views_are_never_selected(spark):
    assert 7 not in _selected(spark, [S.Rule("%", "%")])


def test_rule_errors_in_order(spark):
    rules = S.rules_frame(spark, [S.Rule("dbo", "raw_src", "include", "Selection")])
    errs = S.rule_errors(rules, _catalog(spark)).collect()
    assert [(e.mapping_id, e.reason) for e in errs] == [(1, "unknown_rule_type")]
    rules = S.rules_frame(spark, [S.Rule("dbo", "nothing_here")])
    assert S.rule_errors(rules, _catalog(spark)).first().reason == "empty_selection"
    rules = S.rules_frame(spark, [S.Rule("dbo", "raw%", "explicit")])
    assert S.rule_errors(rules, _catalog(spark)).first().reason == "bad_action"
    rules = S.rules_frame(spark, [S.Rule("dbo", "raw_src", rule_id="1"), S.Rule("dbo", "rawXsrc", rule_id="1")])
    assert S.rule_errors(rules, _catalog(spark)).first().reason == "duplicate_rule_id"
    rules = S.rules_frame(spark, [S.Rule("dbo", "raw_src", "exclude")])
    assert S.rule_errors(rules, _catalog(spark)).first().reason == "no_include"


NAME = st.text(alphabet=st.sampled_from(list("abAB_%x. \\")), min_size=0, max_size=6)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    names=st.lists(st.tuples(NAME.filter(lambda s: "%" not in s), NAME.filter(lambda s: "%" not in s)),
                   min_size=1, max_size=8),
    patterns=st.lists(st.tuples(NAME, NAME), min_size=1, max_size=3),
)
def test_matching_equals_brute_force(spark, names, patterns):
    rows = [(i, s, t, "BASE TABLE") for i, (s, t) in enumerate(names)]
    rules = [S.Rule(sp, tp, rule_id=str(j)) for j, (sp, tp) in enumerate(patterns)]
    hits = S.match_rules(S.rules_frame(spark, rules), _catalog(spark, rows)).select("object_id").distinct()
    got = sorted(r.object_id for r in hits.collect())
    want = sorted(i for i, (s, t) in enumerate(names)
                  if any(python_match(s, sp) and python_match(t, tp) for sp, tp in patterns))
    assert got == want


def test_scan_selected_refuses_invalid_or_empty_rules(spark):
    import pytest

    from lakeport.sources.tables import TableSource

    src = TableSource(spark, {("tpch", "region"): spark.range(3).toDF("r"), ("tpch", "nation"): spark.range(5).toDF("n")})
    ok = S.scan_selected(src, S.rules_frame(spark, [S.Rule("tpch", "%ion", rule_id="1"),
                                                     S.Rule("tpch", "region", "exclude", rule_id="2")]))
    assert list(ok) == [("tpch", "nation")] and ok[("tpch", "nation")].count() == 5
    with pytest.raises(ValueError, match="unknown_rule_type"):
        S.scan_selected(src, S.rules_frame(spark, [S.Rule("tpch", "%", rule_type="transformation")]))
    with pytest.raises(ValueError, match="empty_selection"):
        S.scan_selected(src, S.rules_frame(spark, [S.Rule("tpch", "nothing")]))
