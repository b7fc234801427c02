"""Streams resume where they stopped, ignore replays and take late versions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException

from orderhouse.streaming import incremental as inc

SCHEMA = ("order_id long, store_id long, channel_id long, payment_order_id long, delivery_order_id long, "
          "order_status string, order_amount double, order_delivery_fee double, order_delivery_cost double, "
          "order_created_hour long, order_moment_created string, order_moment_accepted string, "
          "order_moment_ready string, order_moment_collected string, order_moment_finished string, "
          "order_metric_cycle_time double, exported_at timestamp_ntz")


def _order(oid, status, created, exported):
    return (oid, 1, 2, oid, oid, status, 50.0, 1.0, None, 20, created, None, None, None, None, None, exported)


def _write(spark, rows, path):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(path)


def test_order_fact_stream_restarts_and_takes_late_versions(spark, tmp_path):
    src, state, ckpt = str(tmp_path / "src"), str(tmp_path / "state"), str(tmp_path / "ckpt")
    d1, d2, d3 = dt.datetime(2021, 1, 2, 7), dt.datetime(2021, 1, 3, 7), dt.datetime(2021, 1, 20, 7)
    _write(spark, [_order(1, "CANCELED", "1/1/2021 8:00:00 PM", d1), _order(2, "FINISHED", "1/1/2021 9:00:00 PM", d1),
                   _order(2, "FINISHED", "1/1/2021 9:00:00 PM", d1)], src)
    schema = spark.createDataFrame([], SCHEMA).schema
    first = inc.order_fact_stream(spark, src, schema, state, ckpt)
    assert first.count() == 2
    # a later export re-sends order 1 with a new status and a new day, and a late order arrives
    _write(spark, [_order(1, "FINISHED", "1/2/2021 8:00:00 PM", d3), _order(3, "FINISHED", "1/1/2021 10:00:00 PM", d2)],
           src)
    out = {r["id_order"]: r for r in inc.order_fact_stream(spark, src, schema, state, ckpt).collect()}
    assert set(out) == {1, 2, 3}
    assert out[1]["order_status"] == "FINISHED" and out[1]["id_date"] == dt.date(2021, 1, 2)
    assert out[1]["order_delivery_cost"] == 0.0 and out[1]["order_amount_value"] == "Low"
    # replaying an old batch changes nothing
    table = inc.VersionTable(state, ["id_order"], inc.VERSION)
    replay = inc.fact_rows(spark.createDataFrame([_order(1, "CANCELED", "1/1/2021 8:00:00 PM", d1)], SCHEMA))
    table.add(replay)
    again = {r["id_order"]: r["order_status"] for r in table.read(spark, replay.schema).collect()}
    assert again == {1: "FINISHED", 2: "FINISHED", 3: "FINISHED"}


def test_payment_fact_reads_only_the_day_and_store_of_stored_orders(spark, tmp_path):
    """Versions exported at the same moment, repeated payments and payments without an order keep their values."""
    payment = "payment_id long, payment_order_id long, payment_amount double, payment_fee double, payment_method string, payment_status string"
    orders = inc.Feed(str(tmp_path / "orders"), spark.createDataFrame([], SCHEMA).schema)
    payments = inc.Feed(str(tmp_path / "payments"), spark.createDataFrame([], payment).schema)
    day = dt.datetime(2021, 1, 2, 7)
    for status, created in (("FINISHED", "1/1/2021 8:00:00 PM"), ("CANCELED", "1/2/2021 8:00:00 PM"), ("FINISHED", None)):
        _write(spark, [_order(1, status, created, day), _order(2, status, None, day)], orders.source)
    rows = [(7, 1, 9.5, None, "VOUCHER", "PAID"), (7, 1, 9.5, None, "VOUCHER", "PAID"), (8, 2, None, None, None, None),
            (9, 3, 1.0, 0.1, "ONLINE", "PAID"), (10, None, 1.0, 0.1, "ONLINE", "PAID")]
    spark.createDataFrame(rows, payment).write.parquet(payments.source)
    fact = inc.payment_fact_stream(spark, orders, payments, str(tmp_path / "state"), str(tmp_path / "ckpt"), max_files=1)
    assert "order_amount_value" not in fact._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in fact.collect()} == {
        (7, 1, dt.date(2021, 1, 1), 1, 9.5, None, "VOUCHER", "PAID"), (8, 2, None, 1, None, None, None, None),
        (9, 3, None, -1, 1.0, 0.1, "ONLINE", "PAID"), (10, None, None, -1, 1.0, 0.1, "ONLINE", "PAID")}
    assert fact.count() == 4
    stored = inc.order_fact_stream(spark, *orders, str(tmp_path / "state/orders"), str(tmp_path / "ckpt/orders"), 1)
    assert {r["order_amount_value"] for r in stored.collect()} == {"Low"}


def test_run_stopped_after_a_write_loses_and_repeats_nothing(spark, tmp_path, monkeypatch):
    src, state, ckpt = str(tmp_path / "src"), str(tmp_path / "state"), str(tmp_path / "ckpt")
    day = dt.datetime(2021, 1, 2, 7)
    schema = spark.createDataFrame([], SCHEMA).schema
    assert inc.order_dedup_stream(spark, str(tmp_path), schema, state, ckpt + "0").count() == 0
    _write(spark, [_order(i, "FINISHED", "1/1/2021 8:00:00 PM", day) for i in range(50)], src)
    assert inc.order_dedup_stream(spark, src, schema, state, ckpt).count() == 50
    _write(spark, [_order(i, "CANCELED", "1/1/2021 8:00:00 PM", day + dt.timedelta(1)) for i in range(40, 60)], src)
    add = inc.VersionTable.add

    def add_and_stop(table, batch):
        add(table, batch)
        raise RuntimeError("stopped before the batch was recorded")

    monkeypatch.setattr(inc.VersionTable, "add", add_and_stop)
    with pytest.raises(StreamingQueryException):
        inc.order_dedup_stream(spark, src, schema, state, ckpt)
    monkeypatch.undo()
    out = inc.order_dedup_stream(spark, src, schema, state, ckpt).collect()
    assert sorted((r.order_id, r.order_status) for r in out) == [
        (i, "FINISHED" if i < 40 else "CANCELED") for i in range(60)]


def test_daily_counts_move_orders_to_their_latest_day(spark, tmp_path):
    src = str(tmp_path / "src")
    d1, d2 = dt.datetime(2021, 1, 2, 7), dt.datetime(2021, 1, 10, 7)
    _write(spark, [_order(1, "FINISHED", "1/1/2021 8:00:00 PM", d1), _order(2, "FINISHED", "1/1/2021 8:00:00 PM", d1)],
           src)
    _write(spark, [_order(1, "FINISHED", "1/5/2021 8:00:00 PM", d2), _order(3, "FINISHED", "bad", d2)], src)
    schema = spark.createDataFrame([], SCHEMA).schema
    out = inc.daily_count_stream(spark, src, schema, str(tmp_path / "cur"), str(tmp_path / "ckpt"), max_files=1)
    assert {r["ds"]: r["y"] for r in out.collect()} == {dt.date(2021, 1, 1): 1, dt.date(2021, 1, 5): 1}
