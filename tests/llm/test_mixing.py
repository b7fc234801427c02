"""Rates bring expected tokens to their targets."""

from __future__ import annotations

import pytest

from orderhouse.llm.mixing import mix_sources, mixing_report, with_rates
from tests.llm.tables import write_tables


def test_rates_meet_targets(spark, sf001):
    """With memberships far apart, counted tokens come close to the weights as well."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet").selectExpr(
        "doc_id", "text", "if(doc_id % 3 = 0, 'a', 'b') source")
    rows = with_rates(docs, {"a": 1.0, "b": 1.0}).collect()
    taken = {s: sum(r.rate * r.tokens for r in rows if r.source == s) for s in "ab"}
    given = {s: sum(r.tokens for r in rows if r.source == s) for s in "ab"}
    assert all(r.rate >= 0 and r.rate - 1 <= r.copies <= r.rate + 1 for r in rows)
    assert sum(taken.values()) == pytest.approx(sum(given.values()), rel=0.01)
    assert abs(taken["a"] - taken["b"]) < 0.5 * abs(given["a"] - given["b"])


def test_many_sources(spark):
    """Each web site may be a source; every second one is twice as long and loses to the others."""
    docs = spark.range(6000).selectExpr("id doc_id", "repeat('some words ', int(20 + 20 * (id % 2))) text", "concat('site', id % 1500) source")
    rows = with_rates(docs).groupBy("source").agg({"tokens": "max", "rate": "avg", "*": "count"}).collect()
    assert len(rows) == 1500 and {r["count(1)"] for r in rows} == {4}
    short, long = ({round(r["avg(rate)"], 6) for r in rows if r["max(tokens)"] == n} for n in (40, 80))
    assert len(short) == len(long) == 1 and min(short) > 1 > max(long) > 0


def test_missed_targets_are_reported(spark, caplog):
    """Sources that read alike always hold a part of each other, so one alone cannot be had."""
    docs = spark.range(40).selectExpr("id doc_id", "'some words' text", "if(id % 2 = 0, 'a', 'b') source")
    with_rates(docs, {"a": 1.0})
    assert "miss their targets" in caplog.text and "'b'" in caplog.text


def test_no_python_on_executors(spark, sf001):
    plan = mixing_report(spark, sf001)._jdf.queryExecution().toString()
    assert not any(word in plan for word in ("Python", "Arrow", "Pandas"))


def test_odd_rows(spark, tmp_path):
    rows = [(1, "a b c", "x"), (2, None, "x"), (3, "", None), (4, "d e f. " * 50000, "y"), (None, "g h", None), (1, "a b c", "x")]
    write_tables(spark, tmp_path, documents=("doc_id long, text string, source string, rate int", [(*r, 7) for r in rows]))
    assert len(mixing_report(spark, str(tmp_path)).collect()) == 6
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    assert mix_sources(docs).columns == docs.columns
    assert mix_sources(docs.limit(0)).count() == 0
    assert mix_sources(docs.where("source is null")).count() == 2
