"""Pairing and flagging semantics on small tables built here, including odd rows."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark import StorageLevel
from pyspark.sql import functions as F

from reconcile.operators import compare, prepare, rules
from reconcile.functions.text import canonical_decimal

KV = "rowkey string, v string"


def flags(df, column="v"):
    return {r["rowkey"]: r[column]["matched"] for r in df.collect()}


def test_cell_and_key_edge_cases(spark):
    # Made-up keys and values covering case, spaces, number formats and null spellings.
    left = [
        ("k01", "a"), ("k02", "a"), ("k03", "a"), ("k04", "100"), ("k05", "010"), ("k06", "a"),
        ("k07", None), ("k09", None), ("k10", None), ("k11", None), ("k12", None),
        (None, "a"), ("k15", "a"), ("k17", "x "),
    ]
    right = [
        ("k01", "a"), ("k02", "b"), ("k03", "A"), ("k04", "100.0"), ("k05", "10"), ("k06", "a "),
        ("k07", None), ("k09", "NULL"), ("k10", "null"), ("k11", "0"), ("k12", " "),
        ("NULL", "a"), ("k16", "a"), ("k17", "x"),
    ]
    report = compare.diff_tables(spark.createDataFrame(left, KV), spark.createDataFrame(right, KV), "rowkey", ["v"])
    got = flags(report)
    assert got == {
        "k01": 1, "k02": 0, "k03": 0, "k04": 0, "k05": 0, "k06": 0, "k07": 1, "k09": 1,
        "k10": 0, "k11": 0, "k12": 0, "NULL": 1, "k17": 0,
    }
    values = {r["rowkey"]: (r["v"]["x"], r["v"]["y"]) for r in report.collect()}
    assert values["k07"] == ("NULL", "NULL") and values["NULL"] == ("a", "a")
    assert all(c is not None for r in report.collect() for c in (r["v"]["x"], r["v"]["y"]))


def test_repeated_keys_give_real_pairs_or_fail(spark):
    schema = "rowkey string, a string, b string"
    left = spark.createDataFrame([("d", "1", "1"), ("d", "2", "2")], schema)
    right = spark.createDataFrame([("d", "1", "2")], schema)
    report = compare.diff_tables(left, right, "rowkey", ["a", "b"])
    assert sorted((r["a"]["matched"], r["b"]["matched"]) for r in report.collect()) == [(0, 1), (1, 0)]
    with pytest.raises(Exception, match="key repeats on the left side.*\"d\""):
        compare.diff_tables(left, right, "rowkey", ["a", "b"], on_duplicate="error").collect()
    pairs = compare.align(left, right, "rowkey", ["a", "b"])
    rejoined = compare.combine_reports([compare.column_report(pairs, "rowkey", c) for c in ["a", "b"]])
    assert sorted((r["a_matched"], r["b_matched"]) for r in rejoined.collect()) == [(0, 0), (0, 1), (1, 0), (1, 1)]


def test_rejoin_factors_describe_the_rejoined_reports(spark):
    schema = "rowkey string, a string, b string, c string"
    left = spark.createDataFrame([("d", "1", "1", "x"), ("d", "2", "2", "x"), ("e", "1", "1", "1")], schema)
    right = spark.createDataFrame([("d", "1", "2", "x"), ("e", "1", "0", "1"), (None, "1", "1", "1")], schema)
    pairs = compare.align(left, right, "rowkey", ["a", "b", "c"])
    rejoined = compare.combine_reports([compare.column_report(pairs, "rowkey", c) for c in ["a", "b", "c"]])
    factors = compare.rejoin_factors(left, right, "rowkey", ["a", "b", "c"])
    per_key = {r["rowkey"]: r["joined_rows"] for r in factors.select("rowkey", "joined_rows").distinct().collect()}
    actual = {r["rowkey"]: r["count"] for r in rejoined.groupBy("rowkey").count().collect()}
    assert per_key == {k: float(v) for k, v in actual.items()}
    counted = {(r["rowkey"], r["column_name"], r["x"], r["y"]): r["row_count"] for r in factors.collect()}
    assert counted[("d", "c", "x", "x")] == 2


def test_rejoin_factors_split_single_rows_after_their_join(spark):
    row = ("1", "2", "x")
    tables = [spark.createDataFrame([("s", *row), ("m", *row), *[("m", *row)] * n], "rowkey string, a string, b string, c string") for n in (1, 2)]
    factors = compare.rejoin_factors(*tables, "rowkey", ["a", "b", "c"])
    plan = factors._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Join")
    assert {(r["rowkey"], r["row_count"], r["joined_rows"]) for r in factors.collect()} == {("s", 1, 1.0), ("m", 6, 216.0)}
    assert factors.count() == 6


def test_native_types_and_composite_keys(spark):
    schema = "k1 bigint, k2 int, q double, ts timestamp_ntz"
    import datetime as dt

    t = dt.datetime(2026, 1, 1)
    left = spark.createDataFrame([(1, 1, 1.0, t), (1, None, None, None), (2, 1, float("nan"), t)], schema)
    right = spark.createDataFrame([(1, 1, 2.0, t), (1, None, None, t), (2, 1, float("nan"), t)], schema)
    out = compare.diff_tables(left, right, ["k1", "k2"], ["q", "ts"], null_token=None, layout="flat")
    assert out.columns == ["k1", "k2", "q_x", "q_y", "q_matched", "ts_x", "ts_y", "ts_matched"]
    got = {(r["k1"], r["k2"]): (r["q_matched"], r["ts_matched"]) for r in out.collect()}
    assert got == {(1, 1): (0, 1), (1, None): (1, 0), (2, 1): (1, 1)}
    with pytest.raises(TypeError):
        compare.diff_tables(left, right.withColumn("q", F.col("q").cast("string")), ["k1", "k2"], ["q"], null_token=None)


def test_generated_names_must_not_collide(spark):
    df = spark.createDataFrame([("1", "2", "3")], "a_x string, a string, b string")
    with pytest.raises(ValueError, match="collide"):
        compare.diff_tables(df, df, "a_x", ["a", "b"])


def test_columns_bind_by_name_ignoring_case(spark):
    left = spark.createDataFrame([("1", "a", "b")], "rowkey string, v string, w string")
    right = spark.createDataFrame([("b", "A", "1")], "W string, V string, ROWKEY string")
    out = compare.diff_tables(left, right, "rowkey", ["v", "w"]).collect()[0]
    assert (out["v"]["y"], out["w"]["y"], out["w"]["matched"]) == ("A", "b", 1)


def test_full_outer_diff_marks_one_sided_rows(spark):
    left = spark.createDataFrame([("a", "1"), ("b", "1"), (None, "1")], KV)
    right = spark.createDataFrame([("a", "2"), ("c", "1"), ("c", "1")], KV)
    out = compare.full_outer_diff(left, right, "rowkey", ["v"]).collect()
    by = sorted((r["presence"], r["rowkey"], r["v"]["x"], r["v"]["y"], r["v"]["matched"]) for r in out)
    assert by == [
        ("both", "a", "1", "2", 0),
        ("left_only", "NULL", "1", None, 0),
        ("left_only", "b", "1", None, 0),
        ("right_only", "c", None, "1", 0),
        ("right_only", "c", None, "1", 0),
    ]


def test_filters_split_pairs_and_union_keeps_duplicates(spark):
    left = spark.createDataFrame([("a", "1"), ("a", "1"), ("b", "2")], KV)
    right = spark.createDataFrame([("a", "1"), ("b", "3")], KV)
    pairs = compare.align(left, right, "rowkey", ["v"])
    m, mm = compare.matched_rows(pairs, "v"), compare.mismatched_rows(pairs, "v")
    assert m.count() + mm.count() == pairs.count() == 3
    both = compare.union_reports(m.withColumn("f", F.lit(1)), mm.withColumn("f", F.lit(0)))
    assert sorted(r["f"] for r in both.collect()) == [0, 1, 1]


def test_nest_and_flatten_are_inverse(spark):
    left = spark.createDataFrame([("a", "1")], KV)
    report = compare.diff_tables(left, left, "rowkey", ["v"])
    flat = compare.flatten_report(report, ["v"])
    assert flat.columns == ["rowkey", "v_x", "v_y", "v_matched"]
    assert compare.nest_report(flat, ["v"]).collect() == report.collect()


def test_persisted_stores_on_disk_and_releases(spark):
    df = spark.range(10)
    with prepare.persisted(df) as stored:
        assert stored.storageLevel == StorageLevel.DISK_ONLY
        assert stored.count() == 10
    assert not df.is_cached


def test_fill_nulls_only_touches_text_columns(spark):
    df = spark.createDataFrame([(None, None, ""), ("x", 1, "null")], "a string, n int, b string")
    out = prepare.fill_nulls(df).collect()
    assert [tuple(r) for r in out] == [("NULL", None, ""), ("x", 1, "null")]


@pytest.mark.parametrize(
    "x,y,kind,flag",
    [
        ("10.0", "010", "amount", 1), (" 5 ", "5", "amount", 1), ("NULL", "", "amount", 1), ("null", "NULL", "code", 1),
        ("5", "NULL", "amount", 0), ("abc", "ABC", "amount", 0), ("abc ", "ABC", "code", 1), ("-0", "0.00", "count", 1),
        ("1.5", "1.50 ", "amount", 1), ("1,500", "1500", "amount", 0), ("25/50", "25/50", "code", 1),
    ],
)
def test_lenient_flags(spark, x, y, kind, flag):
    row = spark.range(1).select(rules.lenient_flag(F.lit(x), F.lit(y), kind).alias("f")).collect()[0]
    assert row["f"] == flag


@pytest.mark.parametrize(
    "text,canonical",
    [("10", "10"), ("010", "10"), ("10.0", "10"), ("-0.0", "0"), (".5", "0.5"), ("+3.140", "3.14"), ("5.", "5"),
     ("1e3", None), (" 1", None), ("1.2.3", None), ("123456789012345678901234567890.25", "123456789012345678901234567890.25")],
)
def test_canonical_decimal(spark, text, canonical):
    assert spark.range(1).select(canonical_decimal(F.lit(text)).alias("c")).collect()[0]["c"] == canonical


keys = st.sampled_from(["a", "b", "c", None, "NULL"])
vals = st.sampled_from(["1", "2", "x", None, "NULL", " 1"])
rows = st.lists(st.tuples(keys, vals, vals), max_size=8)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(left=rows, right=rows)
def test_properties(spark, left, right):
    schema = "rowkey string, a string, b string"
    l, r = spark.createDataFrame(left, schema), spark.createDataFrame(right, schema)
    def fill(v):
        return "NULL" if v is None else v

    expected_pairs = sum(1 for x in left for y in right if fill(x[0]) == fill(y[0]))
    report = compare.diff_tables(l, r, "rowkey", ["a", "b"]).collect()
    assert len(report) == expected_pairs
    swapped = compare.diff_tables(r, l, "rowkey", ["a", "b"]).collect()
    def norm(rs, swap):
        return sorted(
            (x["rowkey"],)
            + tuple((x[c]["y"], x[c]["x"]) if swap else (x[c]["x"], x[c]["y"]) for c in "ab")
            + tuple(x[c]["matched"] for c in "ab")
            for x in rs
        )

    assert norm(report, False) == norm(swapped, True)
    unique = list({fill(x[0]): x for x in left}.values())
    u = spark.createDataFrame(unique, schema)
    self_diff = compare.diff_tables(u, u, "rowkey", ["a", "b"]).collect()
    assert len(self_diff) == len(unique)
    assert all(x[c]["matched"] == 1 for x in self_diff for c in "ab")


def test_recommended_settings_apply(spark):
    from reconcile.session import RECOMMENDED_SQL_CONF, apply_recommended

    apply_recommended(spark)
    assert all(spark.conf.get(k) == v for k, v in RECOMMENDED_SQL_CONF.items() if k != "spark.sql.shuffle.partitions")


def test_report_plan_is_one_join_over_pruned_scans(spark, data_root):
    from reconcile.plans import extracts

    df = extracts.policy_extract_diff(spark, f"{data_root}/sf0.01")
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin") == 1 and "BroadcastHashJoin" not in plan
    assert "remarks" not in df._jdf.queryExecution().sparkPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_strict_mode_checks_under_any_action(spark):
    schema = "rowkey string, a string"
    left = spark.createDataFrame([("d", "1"), ("d", "2"), ("e", "1")], schema)
    right = spark.createDataFrame([("d", "1"), ("e", "1")], schema)
    with pytest.raises(Exception, match="key repeats on the left side"):
        compare.diff_tables(left, right, "rowkey", ["a"], on_duplicate="error").where("rowkey = 'e'").take(1)
    with pytest.raises(Exception, match="key repeats on the right side"):
        compare.diff_tables(right, left, "rowkey", ["a"], on_duplicate="error").count()
    unique = spark.createDataFrame([("d", "1"), ("e", "2")], schema)
    out = compare.diff_tables(unique, right, "rowkey", ["a"], on_duplicate="error")
    assert out.count() == 2
    assert sorted((r["rowkey"], r["a"]["matched"]) for r in out.collect()) == [("d", 1), ("e", 0)]


def test_hot_key_is_split_over_join_tasks(spark):
    # Made-up rows: one key holds nearly all left rows.
    left = spark.range(200_000).selectExpr("if(id % 50 = 0, cast(id as string), 'hot') rowkey", "cast(id as string) v")
    right = spark.range(200_000).selectExpr("if(id = 1, 'hot', cast(id as string)) rowkey", "cast(id as string) v")
    settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        report = compare.diff_tables(left.repartition(8), right, "rowkey", ["v"], strategy="merge")
        assert len(report.collect()) == 200_000
        assert "skew=true" in report._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
