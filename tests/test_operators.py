"""Edge cases of the migration operators on small hand-built rows."""

from __future__ import annotations

import base64
import decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyshift.functions.columns import base64_line, base64_mime, date_text, round_to_int
from keyshift.operators.keys import build_id_map, relink_links, remap
from keyshift.operators.load import assign_ids, load_skip_errors, load_until_error, positions, update_by_key
from keyshift.operators.nested import array_to_json, nest_children, unnest_children
from keyshift.operators.shape import exclude_seed_rows, filter_attachments, require_not_null


def test_department_precedence(spark):
    df = spark.createDataFrame([(1, 1), (2, None), (3, 1), (4, 2)], "id long, company_id long")
    kept = exclude_seed_rows(df, 2, 1, exempt=F.col("company_id").isNull())
    assert sorted(r.id for r in kept.collect()) == [2, 3]


@pytest.mark.parametrize(
    "policy,expected",
    [
        ("keep", [(1, 10), (2, 99), (3, None)]),
        ("null", [(1, 10), (2, None), (3, None)]),
        ("drop", [(1, 10)]),
    ],
)
def test_miss_policies(spark, policy, expected):
    rows = spark.createDataFrame([(1, 10), (2, 99), (3, None)], "k long, ref long")
    id_map = spark.createDataFrame([(10, 1)], "old_id long, id long")
    out = remap(rows, "ref", id_map, policy).collect()
    got = sorted((r.k, r.ref) for r in out)
    want = sorted((k, 1 if v == 10 else v) for k, v in expected)
    assert got == want


def test_reject_policy_reports_misses(spark):
    rows = spark.createDataFrame([(1, 10), (2, 99), (3, None)], "k long, ref long")
    id_map = spark.createDataFrame([(10, 1)], "old_id long, id long")
    out = {r.k: (r.ref, r.error) for r in remap(rows, "ref", id_map, "reject", error_value="no_contract").collect()}
    assert out == {1: (1, None), 2: (None, "no_contract"), 3: (None, "no_contract")}


def test_zero_is_an_empty_reference(spark):
    rows = spark.createDataFrame([(1, 0), (2, 5)], "k long, ref long")
    id_map = spark.createDataFrame([(0, 7), (5, 8)], "old_id long, id long")
    out = {r.k: r.ref for r in remap(rows, "ref", id_map, "keep", zero_is_null=True).collect()}
    assert out == {1: None, 2: 8}


def test_null_old_id_never_matches(spark):
    target = spark.createDataFrame([(1, None, True), (5, 3, True)], "id long, old_id long, active boolean")
    rows = spark.createDataFrame([(1, None), (2, 3)], "k long, ref long")
    out = {r.k: r.ref for r in remap(rows, "ref", build_id_map(target), "null").collect()}
    assert out == {1: None, 2: 5}


def test_archived_rows_hidden_only_when_asked(spark):
    target = spark.createDataFrame([(4, 40, False), (5, 50, None), (6, 60, True)],
                                   "id long, old_id long, active boolean")
    assert sorted(r.old_id for r in build_id_map(target, include_archived=False).collect()) == [60]
    assert sorted(r.old_id for r in build_id_map(target, include_archived=True).collect()) == [40, 50, 60]


def test_duplicate_old_id_takes_lowest_and_adds_no_rows(spark):
    target = spark.createDataFrame([(9, 3, True), (7, 3, True)], "id long, old_id long, active boolean")
    rows = spark.createDataFrame([(1, 3)], "k long, ref long")
    out = remap(rows, "ref", build_id_map(target), "keep").collect()
    assert [(r.k, r.ref) for r in out] == [(1, 7)]


def test_mutual_links_are_both_restored(spark):
    source = spark.createDataFrame([(100, 200), (200, 100)], "id long, parent_id long")
    target = spark.createDataFrame([(2, 100, True), (3, 200, True)], "id long, old_id long, active boolean")
    links = relink_links(target, source, {"parent_id": build_id_map(target)})
    assert {(r.id, r.parent_id) for r in links.collect()} == {(2, 3), (3, 2)}


def test_first_error_stops_and_skip_loads_the_rest(spark):
    rows = spark.createDataFrame([(i, "bad" if i == 3 else None) for i in range(1, 6)], "position long, err string")
    loaded, stop = load_until_error(rows, "position", F.col("err"))
    assert stop == 3 and sorted(r.position for r in loaded.collect()) == [1, 2]
    good, bad = load_skip_errors(rows, F.col("err"))
    assert sorted(r.position for r in good.collect()) == [1, 2, 4, 5]
    assert [r.position for r in bad.collect()] == [3]
    clean = rows.withColumn("err", F.lit(None).cast("string"))
    everything, none = load_until_error(clean, "position", F.col("err"))
    assert none is None and everything.count() == 5


def test_rounding_rules(spark):
    schema = "d decimal(18,2), x double"
    df = spark.createDataFrame(
        [(decimal.Decimal("2.50"), 2.5), (decimal.Decimal("-2.50"), 3.5), (None, None)], schema
    )
    types = {f.name: f.dataType for f in df.schema.fields}
    out = df.select(round_to_int(F.col("d"), types["d"]).alias("d"),
                    round_to_int(F.col("x"), types["x"]).alias("x")).collect()
    assert [(r.d, r.x) for r in out] == [(3, 2), (-3, 4), (None, None)]


def test_rounding_overflow_fails(spark):
    df = spark.createDataFrame([(3.0e10,)], "x double")
    with pytest.raises(Exception):
        df.select(round_to_int(F.col("x"), T.DoubleType())).collect()


@pytest.mark.parametrize("n,plain,mime", [(0, 0, 0), (1, 4, 5), (57, 76, 77), (58, 80, 82), (200, 268, 272)])
def test_base64_lengths_and_round_trip(spark, n, plain, mime):
    data = bytes((i * 37) % 256 for i in range(n))
    df = spark.createDataFrame([(bytearray(data),)], "content binary")
    row = df.select(base64_line(F.col("content")).alias("a"), base64_mime(F.col("content")).alias("b")).first()
    assert len(row.a) == plain and len(row.b) == mime
    assert base64.b64decode(row.a) == data
    assert row.b == base64.encodebytes(data).decode()
    assert "\r" not in row.a + row.b


def test_dates_as_text_ignore_session_zone(spark):
    import datetime as dt

    df = spark.createDataFrame([(dt.datetime(2020, 1, 1, 23, 30), dt.date(1999, 12, 31), None)],
                               "ts timestamp_ntz, d date, n date")
    types = {f.name: f.dataType for f in df.schema.fields}
    row = df.select(*[date_text(F.col(c), types[c]).alias(c) for c in df.columns]).first()
    assert (row.ts, row.d, row.n) == ("2020-01-01", "1999-12-31", None)


def test_patch_overwrites_with_nulls_and_never_inserts(spark):
    target = spark.createDataFrame([(1, 5, 6), (2, 7, 8)], "id long, coach_id long, parent_id long")
    patch = spark.createDataFrame([(1, None, 9), (1, None, 9), (3, 1, 1)], "id long, coach_id long, parent_id long")
    out = sorted(tuple(r) for r in update_by_key(target, patch, "id", ["coach_id", "parent_id"]).collect())
    assert out == [(1, None, 9), (2, 7, 8)]


def test_conflicting_patch_rows_fail(spark):
    target = spark.createDataFrame([(1, 5)], "id long, coach_id long")
    patch = spark.createDataFrame([(1, 2), (1, 3)], "id long, coach_id long")
    with pytest.raises(Exception):
        update_by_key(target, patch, "id", ["coach_id"]).collect()


def test_ids_are_dense_and_independent_of_partitioning(spark):
    rows = [(i, None if i % 5 == 0 else i % 3) for i in range(1, 301)]
    df = spark.createDataFrame(rows, "old_id long, parent long")
    expected = sorted(rows, key=lambda r: (r[1] is not None, r[1] if r[1] is not None else 0, r[0]))
    want = {old: 10 + pos for pos, (old, _) in enumerate(expected, start=1)}
    for parts in (1, 3, 17):
        shuffled = df.repartition(parts)
        got = {r.old_id: r.id for r in assign_ids(shuffled, ["parent", "old_id"], ["old_id"], start=10).collect()}
        assert got == want
    pos = positions(df, ["parent", "old_id"], ["old_id"], num_partitions=5)
    assert sorted(r.position for r in pos.collect()) == list(range(1, 301))


def test_nesting_keeps_nulls_and_round_trips(spark):
    # Made-up contact rows for the test.
    df = spark.createDataFrame(
        [(3, 1, "b", None), (1, 1, "a", "mother"), (2, None, "c", "x"), (4, 2, "", " Aunt")],
        "id long, contacts long, name string, relationship string",
    )
    nested = nest_children(df, "contacts", ["name", "relationship"], "id", "kids")
    got = {r.contacts: [tuple(k) for k in r.kids] for r in nested.collect()}
    assert got == {1: [("a", "mother"), ("b", None)], None: [("c", "x")], 2: [("", " Aunt")]}
    js = {r.contacts: r.j for r in array_to_json(nested, "kids", "j").collect()}
    assert js[1] == '[{"name":"a","relationship":"mother"},{"name":"b","relationship":null}]'
    flat = unnest_children(nested, "kids", ["contacts"], "position").collect()
    assert sorted((r.contacts or 0, r.position, r.name) for r in flat) == [
        (0, 1, "c"), (1, 1, "a"), (1, 2, "b"), (2, 1, "")
    ]


def test_required_field_keeps_blank_strings(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, " ")], "id long, name string")
    assert sorted(r.id for r in require_not_null(df, ["name"]).collect()) == [2, 3]


def test_attachment_filter_is_exact(spark):
    df = spark.createDataFrame(
        [(1, "hr.employee", "image_1920"), (2, "HR.employee", "image_1920"), (3, "hr.employee", None),
         (4, "hr.employee", "image_128")],
        "id long, res_model string, res_field string",
    )
    assert [r.id for r in filter_attachments(df, "hr.employee", "image_1920").collect()] == [1]
    assert sorted(r.id for r in filter_attachments(df, "hr.employee").collect()) == [1, 3, 4]


def test_hot_sort_key_still_spreads_over_partitions(spark):
    # A third of the rows share one manager and a third have none: ranges on
    # the full sort key (manager, then id) still split them evenly, where
    # ranges on the manager alone would put each hot value in one partition.
    from keyshift.operators.load import _sort_exprs

    n = 30000
    df = spark.range(1, n + 1).select(
        F.col("id").alias("old_id"),
        F.when(F.col("id") % 3 == 0, F.lit(7)).when(F.col("id") % 3 == 1, F.lit(None))
        .otherwise(F.col("id") % 97).cast("long").alias("parent"),
    )
    order = ["parent", "old_id"]
    full = df.repartitionByRange(8, *_sort_exprs(order)).groupBy(F.spark_partition_id()).count()
    assert max(r["count"] for r in full.collect()) <= 2 * n / 8
    hot_only = df.repartitionByRange(8, *_sort_exprs(["parent"])).groupBy(F.spark_partition_id()).count()
    assert max(r["count"] for r in hot_only.collect()) >= n / 3
    pos = positions(df, order, ["old_id"], num_partitions=8)
    assert sorted(r.position for r in pos.collect()) == list(range(1, n + 1))
