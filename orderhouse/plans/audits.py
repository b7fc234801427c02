"""Checks of the raw tables before they are loaded into the warehouse."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.functions.text import fold_text, recode_folded
from orderhouse.operators.cleaning import HUB_STATE_NAMES
from orderhouse.plans.geography import ENRICH_STORE_GEOGRAPHY_SQL
from orderhouse.plans.loads import enriched_stores_from_raw
from orderhouse.sources.store import TableStore
from orderhouse.sources.tables import read_table, read_tables


class Reference(NamedTuple):
    """A column whose values are keys of another table."""

    table: str
    column: str
    parent: str
    key: str


WAREHOUSE_REFERENCES = (
    Reference("food_orders", "store_id", "stores", "store_id"),
    Reference("food_orders", "channel_id", "channels", "channel_id"),
    Reference("stores", "hub_id", "hubs", "hub_id"),
    Reference("deliveries", "delivery_order_id", "food_orders", "order_id"),
    Reference("deliveries", "driver_id", "drivers", "driver_id"),
    Reference("payments", "payment_order_id", "food_orders", "order_id"),
)

WAREHOUSE_KEY_AUDIT_SQL = " UNION ALL ".join(f"""
SELECT '{r.table}' AS table_name, '{r.column}' AS column_name, '{r.parent}' AS parent_table, count(*) AS n_rows,
       count(*) FILTER (WHERE {r.column} IS NULL) AS n_null,
       count(*) FILTER (WHERE {r.column} NOT IN (SELECT {r.key} FROM {r.parent} WHERE {r.key} IS NOT NULL)) AS n_orphan_rows,
       count(DISTINCT {r.column}) FILTER (WHERE {r.column} NOT IN (SELECT {r.key} FROM {r.parent} WHERE {r.key} IS NOT NULL)) AS n_orphan_keys
FROM {r.table}""" for r in WAREHOUSE_REFERENCES)


def orphans(tables: dict[str, DataFrame], reference: Reference) -> DataFrame:
    """Rows whose value is no key of the parent table, with the column and table that they should match."""
    rows = tables[reference.table]
    keys = tables[reference.parent].select(F.col(reference.key).alias("__key")).distinct()
    found = rows.where(F.col(reference.column).isNotNull()).join(keys, F.col(reference.column) == F.col("__key"), "left_anti")
    return found.withColumns({"broken_column": F.lit(reference.column), "missing_in": F.lit(reference.parent)})


def key_audit(tables: dict[str, DataFrame], references: tuple[Reference, ...], store: TableStore) -> DataFrame:
    """Publish the orphan rows of each table as ``quarantine_<table>`` and count them, one row per reference.

    A row that breaks two references is in quarantine twice.  The tables given
    stay as they are.
    """
    broken: dict[str, list[DataFrame]] = {}
    for r in references:
        broken.setdefault(r.table, []).append(orphans(tables, r))
    store.publish_many({f"quarantine_{t}": reduce(DataFrame.unionByName, parts) for t, parts in broken.items()})

    reports = []
    for r in references:
        all_rows = tables[r.table].agg(F.count("*").alias("n_rows"), F.count_if(F.col(r.column).isNull()).alias("n_null"))
        kept = store.table(f"quarantine_{r.table}").where(F.col("broken_column") == r.column).agg(
            F.count("*").alias("n_orphan_rows"), F.count_distinct(r.column).alias("n_orphan_keys"))
        names = (F.lit(v).alias(c) for v, c in ((r.table, "table_name"), (r.column, "column_name"), (r.parent, "parent_table")))
        # One row meets one row.
        reports.append(all_rows.join(kept, F.lit(True)).select(*names, "n_rows", "n_null", "n_orphan_rows", "n_orphan_keys"))
    return reduce(DataFrame.unionByName, reports)


def warehouse_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find and set aside rows whose store, channel, hub, order or courier does not exist."""
    names = {r.table for r in WAREHOUSE_REFERENCES} | {r.parent for r in WAREHOUSE_REFERENCES}
    return key_audit(read_tables(spark, folder, *sorted(names)), WAREHOUSE_REFERENCES, TableStore.default(spark))


# Names that hubs and the gazetteer give states, besides the codes that cleaning replaces.
STATE_NAMES = HUB_STATE_NAMES + (("BA", "Bahia"), ("Federal District", "Distrito Federal"))


def _folded_sql(value: str) -> str:
    return f"lower(strip_accents(trim({value})))"


def _state_sql(column: str) -> str:
    pairs = " ".join(f"WHEN {_folded_sql(repr(old))} THEN '{new}'" for old, new in STATE_NAMES)
    return f"CASE {_folded_sql(column)} {pairs} ELSE {column} END"


STORE_STATE_CHECK_SQL = f"""
SELECT *, {_folded_sql('hub_state')} = {_folded_sql('store_state')} AS agrees FROM (
    SELECT s.store_id, s.hub_id, {_state_sql('h.hub_state')} AS hub_state, {_state_sql('s.store_state')} AS store_state
    FROM ({ENRICH_STORE_GEOGRAPHY_SQL}) s LEFT JOIN hubs h ON h.hub_id = s.hub_id)"""


def store_state_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each store's geocoded state is that of its hub; case and accents make no difference."""
    hubs = read_table(spark, folder, "hubs").select("hub_id", "hub_state")
    stores = enriched_stores_from_raw(spark, folder).select("store_id", "hub_id", "store_state")
    states = stores.join(hubs, "hub_id", "left").select(
        "store_id", "hub_id", *(recode_folded(c, STATE_NAMES).alias(c) for c in ("hub_state", "store_state")))
    return states.withColumn("agrees", fold_text("hub_state") == fold_text("store_state"))
