"""Facts from several streams equal a full rebuild, whatever arrives first and wherever a run stops."""

from __future__ import annotations

import pytest

from orderhouse.plans import warehouse as wh
from orderhouse.operators import cleaning
from orderhouse.sources.tables import read_table
from orderhouse.streaming import incremental as inc
from tests.oracle import duck_rows, spark_rows


def parts(df, n):
    """Split rows by a hash of all of them, copies together, into ``n`` frames."""
    from pyspark.sql import functions as F
    return [df.where(F.pmod(F.xxhash64(*df.columns), F.lit(n)) == i) for i in range(n)]


@pytest.mark.parametrize("kind, key, stream, batch", [
    ("deliveries", "delivery_id", inc.delivery_fact_stream, lambda d, f: wh.fact_deliveries(cleaning.clean_deliveries(d), f)),
    ("payments", "payment_id", inc.payment_fact_stream, wh.fact_payments)])
def test_child_facts_follow_their_orders(spark, odd, tmp_path, kind, key, stream, batch):
    orders, rows = read_table(spark, odd, "food_orders"), read_table(spark, odd, kind)
    feeds = inc.Feed(str(tmp_path / "orders"), orders.schema), inc.Feed(str(tmp_path / kind), rows.schema)
    arriving = {"orders": parts(orders, 2), kind: parts(rows, 2)}
    for feed in feeds:
        spark.createDataFrame([], feed.schema).write.parquet(feed.source)

    def run():
        return stream(spark, *feeds, str(tmp_path / "state"), str(tmp_path / "checkpoint"), max_files=1)

    def arrive(name, i):
        arriving[name][i].coalesce(2).write.mode("append").parquet(str(tmp_path / name))

    arrive(kind, 0)
    early = run()
    assert early.where("id_date is not null or store_key <> -1").count() == 0 and early.count() > 0
    arrive("orders", 1)
    arrive("orders", 0)
    run()
    arrive(kind, 1)
    arrive(kind, 0)
    want = batch(rows.dropDuplicates([key]), wh.fact_orders(cleaning.clean_orders(orders)))
    assert spark_rows(run()) == spark_rows(want)


def test_history_counts_every_row_once(spark, odd, tmp_path, monkeypatch):
    orders = read_table(spark, odd, "food_orders")
    source, want = str(tmp_path / "orders"), duck_rows(odd, inc.ORDER_HISTORY_SQL)
    orders.repartition(6).write.parquet(source)

    def run(name, files, merge_after=1):
        return inc.order_history_stream(spark, source, orders.schema, str(tmp_path / name), str(tmp_path / f"{name}-checkpoint"),
                                        files, merge_after)

    assert spark_rows(inc.daily_history(run("whole", 6))) == want
    assert spark_rows(inc.daily_history(run("unmerged", 2, 99))) == want
    add = inc.OrderHistory.add

    def add_and_stop(table, rows, batch_id):
        add(table, rows, batch_id)
        if batch_id == 2:
            raise RuntimeError("stopped before the batch was recorded")

    monkeypatch.setattr(inc.OrderHistory, "add", add_and_stop)
    with pytest.raises(Exception, match="stopped before"):
        run("stopped", 1)
    monkeypatch.undo()
    table = inc.OrderHistory(str(tmp_path / "stopped"), ["id_order"])
    stored = inc.history_rows(orders).schema
    table.merge(spark, stored)
    # A merge that stopped midway leaves a folder without a mark of completion.
    (tmp_path / "stopped" / "merged" / "000000099--half").mkdir()
    history = run("stopped", 1, 2)
    assert spark_rows(inc.daily_history(history)) == want
    table.merge(spark, stored)
    assert spark_rows(inc.daily_history(table.read(spark, stored))) == want and history.count() == orders.select("order_id").distinct().count()


def test_reads_leave_merged_batches_aside(spark, tmp_path):
    table = inc.VersionTable(str(tmp_path / "t"), ["k"], "v")
    for v in range(3):
        table.add(spark.createDataFrame([(1, v), (None, v), (v + 2, v)], "k long, v long"))
    schema = spark.createDataFrame([], "k long, v long").schema
    table.merge(spark, schema)
    table.add(spark.createDataFrame([(1, 9), (None, 1)], "k long, v long"))
    now = table.read(spark, schema)
    assert spark_rows(now) == spark_rows(spark.createDataFrame([(1, 9), (None, 2), (2, 0), (3, 1), (4, 2)], schema))
    assert len({f.split("/t/")[1].split("/")[0] + f.split("/t/")[1].split("/")[1] for f in now.inputFiles()}) == 2
