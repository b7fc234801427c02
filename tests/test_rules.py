"""Cleaning rules, column pruning and deduplication on small hand-made rows."""

from __future__ import annotations

import datetime as dt


from orderhouse.functions.moments import parse_moment, parse_number
from orderhouse.functions.rules import band, compose_recode, fill_nulls, recode
from orderhouse.operators import cleaning
from orderhouse.operators.columns import drop_columns, keep_columns
from orderhouse.operators.dedup import duplicate_count, first_in_file_order, latest_per_key


def test_amount_bands_are_strict_and_null_is_top(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 199.99, 200.0, 999.0, 1000.0, 2000.0, 5000.0, None]],
                               "order_amount double")
    b = cleaning.ORDER_AMOUNT_BANDS
    got = [r[0] for r in df.select(band(b.source, b.rules, b.default)).collect()]
    assert got == ["Low", "Low", "Medium", "Medium", "High", "Very High", "Very High", "Very High"]


def test_null_label_option(spark):
    df = spark.createDataFrame([(None,), (1.0,)], "x double")
    got = [r[0] for r in df.select(band("x", [("<", 5, "small")], "big", null_label="none")).collect()]
    assert got == ["none", "small"]


def test_recode_pairs_chain_and_keep_unknown_values(spark):
    assert compose_recode([("a", "b"), ("b", "c")]) == {"a": "c", "b": "c"}
    df = spark.createDataFrame([("a",), ("b",), ("z",), (None,)], "s string")
    got = [r[0] for r in df.select(recode("s", [("a", "b"), ("b", "c"), (None, "n")])).collect()]
    assert got == ["c", "c", "z", "n"]


def test_hub_state_recode_is_exact(spark):
    hubs = spark.createDataFrame(
        [(1, "SP"), (2, " sp"), (3, "rj"), (4, "BA"), (5, None), (6, "DF")], "hub_id long, hub_state string")
    got = dict(cleaning.clean_hubs(hubs).collect())
    assert got == {1: "São Paulo", 2: " sp", 3: "rj", 4: "BA", 5: None, 6: "Distrito Federal"}


def test_fill_skips_absent_columns(spark):
    df = spark.createDataFrame([(None,), (2,)], "a long")
    assert [r[0] for r in fill_nulls(df, {"a": -1, "missing": 0}).collect()] == [-1, 2]


def test_backfill_replaces_the_pair_only_for_known_parents(spark):
    stores = spark.createDataFrame([
        (1, 10, None, -46.0),      # one missing: pair replaced
        (2, 10, -23.0, -46.0),     # complete: kept
        (3, None, None, None),     # no hub: kept
        (4, 99, None, 1.0),        # unknown hub: kept
        (5, 11, 0.0, 0.0),         # (0, 0) is not missing
        (6, 12, None, None),       # hub without coordinates: nulls copied
    ], "store_id long, hub_id long, store_latitude double, store_longitude double")
    hubs = spark.createDataFrame([(10, -22.5, -43.1), (11, -1.0, -1.0), (12, None, None)],
                                 "hub_id long, hub_latitude double, hub_longitude double")
    out = cleaning.backfill_pair(stores, hubs, "hub_id", ("store_latitude", "store_longitude"),
                                 ("hub_latitude", "hub_longitude"), flag="b")
    got = {r["store_id"]: (r["store_latitude"], r["store_longitude"], r["b"]) for r in out.collect()}
    assert got == {1: (-22.5, -43.1, True), 2: (-23.0, -46.0, False), 3: (None, None, False),
                   4: (None, 1.0, False), 5: (0.0, 0.0, False), 6: (None, None, True)}


def test_moment_parsing(spark):
    rows = ["1/31/2021 7:05:09 PM", "1/1/2021 12:01:36 AM", "2/30/2021 1:00:00 PM", "2021-01-31 19:05:09",
            "", "1/31/2021 7:05:09", None, "11/4/2018 12:30:00 AM", "12/5/2021 12:00:00 PM"]
    df = spark.createDataFrame([(r,) for r in rows], "s string")
    got = [r[0] for r in df.select(parse_moment("s")).collect()]
    assert got == [dt.datetime(2021, 1, 31, 19, 5, 9), dt.datetime(2021, 1, 1, 0, 1, 36), None, None, None,
                   None, None, dt.datetime(2018, 11, 4, 0, 30), dt.datetime(2021, 12, 5, 12, 0)]


def test_strict_numbers(spark):
    rows = ["1.5", "-2", "+3e2", ".5", "1,5", "1d", "NaN", "abc", None, "1e", "7."]
    df = spark.createDataFrame([(r,) for r in rows], "s string")
    got = [r[0] for r in df.select(parse_number("s")).collect()]
    assert got == [1.5, -2.0, 300.0, 0.5, None, None, None, None, None, None, 7.0]


def test_keep_and_drop_ignore_absent_names(spark):
    df = spark.createDataFrame([(1, "x", 2.0)], "a long, b string, c double")
    assert keep_columns(df, ["c", "zz", "a"]).columns == ["a", "c"]
    assert drop_columns(df, ["b", "zz"]).columns == ["a", "c"]


def test_latest_per_key_is_deterministic_on_ties(spark):
    t1, t2 = dt.datetime(2021, 1, 2), dt.datetime(2021, 1, 3)
    df = spark.createDataFrame([
        (1, t1, "CANCELED", 5.0), (1, t2, "FINISHED", None), (1, t2, "FINISHED", 7.0),
        (2, t1, "FINISHED", 1.0), (2, t1, "FINISHED", 1.0), (None, t1, "X", 0.0), (None, t2, "Y", 0.0),
    ], "order_id long, exported_at timestamp_ntz, order_status string, order_amount double")
    got = sorted(latest_per_key(df.repartition(3), ["order_id"], "exported_at").collect(),
                 key=lambda r: (r[0] is None, r[0] or 0))
    assert [tuple(r) for r in got] == [(1, t2, "FINISHED", 7.0), (2, t1, "FINISHED", 1.0), (None, t2, "Y", 0.0)]


def test_duplicate_count_counts_null_keys_as_duplicates(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (2, None), (3, 3)], "a long, b long")
    r = duplicate_count(df, ["a", "b"]).first()
    assert (r["n_rows"], r["duplicates"]) == (4, 2)


def test_first_in_file_order(spark, tmp_path):
    path = str(tmp_path / "t.parquet")
    spark.createDataFrame([(1, "first"), (2, "x"), (1, "second")], "k long, v string").coalesce(1) \
        .write.parquet(path)
    got = dict(first_in_file_order(spark.read.parquet(path), ["k"]).collect())
    assert got == {1: "first", 2: "x"}


def test_clean_orders_keeps_one_current_row(spark):
    t1, t2 = dt.datetime(2021, 1, 2, 7), dt.datetime(2021, 1, 9, 7)
    cols = ("order_id long, store_id long, channel_id long, order_status string, order_amount double, "
            "order_delivery_fee double, order_delivery_cost double, order_moment_created string, "
            "order_moment_collected string, order_moment_finished string, exported_at timestamp_ntz")
    df = spark.createDataFrame([
        (1, 5, 2, "CANCELED", 200.0, 1.0, None, "1/1/2021 8:00:00 PM", None, None, t1),
        (1, 5, 2, "FINISHED", 200.0, 1.0, None, "1/1/2021 8:00:00 PM", "1/1/2021 8:30:00 PM", "", t2),
    ], cols)
    (r,) = cleaning.clean_orders(df).collect()
    assert r["order_status"] == "FINISHED" and r["order_delivery_cost"] == 0.0
    assert r["order_amount_value"] == "Medium" and r["order_moment_finished"] is None
    assert "exported_at" not in r.asDict()
