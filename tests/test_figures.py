"""Restated figures equal a rebuild of the fact for every export day."""

from __future__ import annotations

from collections import defaultdict

import pytest

from orderhouse.plans.figures import restated_daily_figures
from orderhouse.plans.loads import FACT_ORDERS_SQL
from tests.oracle import duck


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_restated_figures_equal_rebuilds(spark, request, folder):
    folder = request.getfixturevalue(folder)
    con = duck(folder)
    con.execute(f"CREATE TABLE exported AS SELECT * FROM read_parquet('{folder}/food_orders.parquet')")
    want, before = {}, {}
    for (known_on,) in con.execute("SELECT DISTINCT CAST(exported_at AS DATE) FROM exported ORDER BY 1").fetchall():
        con.execute(f"CREATE OR REPLACE VIEW food_orders AS SELECT * FROM exported WHERE CAST(exported_at AS DATE) <= DATE '{known_on}'")
        now = {r[0]: r for r in con.execute(FACT_ORDERS_SQL).fetchall()}
        days, changed = defaultdict(list), defaultdict(set)
        for order, row in now.items():
            days[row[1]].append(row)
        for order in now.keys() | before.keys():
            if now.get(order) != before.get(order):
                for row in (now.get(order), before.get(order)):
                    if row:
                        changed[row[1]].add(order)
        for day in changed.keys() - {None}:
            rows = days[day]
            want[day, known_on] = (len(changed[day]), len(rows), sum(r[4] == "FINISHED" for r in rows), pytest.approx(sum(r[5] or 0 for r in rows)))
        before = now
    got = {(r.id_date, r.known_on): tuple(r)[2:] for r in restated_daily_figures(spark, folder).collect()}
    assert got == want and want
