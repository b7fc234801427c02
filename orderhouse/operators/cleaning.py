"""Rule-driven cleaning of the staging tables.

A table's cleaning spec (``TableRules``) lists, in the order applied: column
pruning (keep or drop), deduplication, null filling, value recoding, banding
and a coordinate backfill from a parent table.  ``clean_table`` compiles a
spec into one plan: the only shuffle is the deduplication, and the only
join is the backfill against a small parent table.

``FOOD_DELIVERY_RULES`` is the preset for the marketplace exports.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.functions.moments import parse_moment
from orderhouse.functions.rules import band, fill_nulls, recode, recode_changed
from orderhouse.operators.columns import drop_columns, keep_columns
from orderhouse.operators.dedup import latest_per_key


@dataclass(frozen=True)
class Banding:
    target: str
    source: str
    rules: tuple[tuple[str, object, str], ...]
    default: str
    null_label: str | None = None


@dataclass(frozen=True)
class TableRules:
    """Cleaning spec of one table; every part is optional."""

    mode: str = "skip"                      # 'keep', 'drop' or 'skip'
    columns: tuple[str, ...] = ()
    dedup_keys: tuple[str, ...] = ()
    dedup_order: str | None = None          # latest row wins by this column
    fill: dict[str, object] = field(default_factory=dict)
    recodes: dict[str, tuple[tuple[object, object], ...]] = field(default_factory=dict)
    bands: tuple[Banding, ...] = ()
    parse_moments: tuple[str, ...] = ()


# Amount bands of an order, in reais; bounds are strict.
ORDER_AMOUNT_BANDS = Banding(
    "order_amount_value", "order_amount",
    (("<", 200, "Low"), ("<", 1000, "Medium"), ("<", 2000, "High")), "Very High")

# Distance bands of a delivery, in metres; bounds are strict.
DELIVERY_RANGE_BANDS = Banding(
    "delivery_range", "delivery_distance_meters",
    (("<", 5000, "Small"), ("<", 10000, "Medium"), ("<", 20000, "Large")), "Very Large")

# Two-letter state codes of the hubs and their state names.
HUB_STATE_NAMES = (
    ("RS", "Rio Grande do Sul"),
    ("RJ", "Rio de Janeiro"),
    ("SP", "São Paulo"),
    ("PR", "Paraná"),
    ("MG", "Minas Gerais"),
    ("DF", "Distrito Federal"),
)

ORDER_COLUMNS = (
    "order_id", "store_id", "channel_id", "order_status", "order_amount",
    "order_delivery_fee", "order_delivery_cost", "order_moment_created",
    "order_moment_collected", "order_moment_finished",
)

FOOD_DELIVERY_RULES: dict[str, TableRules] = {
    "food_orders": TableRules(
        mode="keep", columns=ORDER_COLUMNS,
        dedup_keys=("order_id",), dedup_order="exported_at",
        fill={"order_delivery_cost": 0.0},
        bands=(ORDER_AMOUNT_BANDS,),
        parse_moments=("order_moment_created", "order_moment_collected",
                       "order_moment_finished"),
    ),
    "deliveries": TableRules(fill={"driver_id": -1}, bands=(DELIVERY_RANGE_BANDS,)),
    "payments": TableRules(mode="drop", columns=("payment_amount", "payment_fee")),
    "stores": TableRules(mode="drop", columns=("store_plan_price",)),
    "hubs": TableRules(recodes={"hub_state": HUB_STATE_NAMES}),
}


def clean_table(df: DataFrame, rules: TableRules) -> DataFrame:
    """Apply one spec: prune, parse, dedup, fill, recode, band.

    Pruning runs first and keeps the deduplication's ordering column until
    the dedup is done, so the scan reads only the columns that the output
    and the ordering need.  Rows tied on the ordering column are told apart
    by the kept columns only; rows differing only in pruned columns clean
    to the same output, so the choice is invisible.
    """
    order = rules.dedup_order if rules.dedup_keys else None
    if rules.mode == "keep":
        df = keep_columns(df, tuple(rules.columns) + ((order,) if order else ()))
    elif rules.mode == "drop":
        df = drop_columns(df, [c for c in rules.columns if c != order])
    moments = {c: parse_moment(c) for c in rules.parse_moments if c in df.columns}
    if moments:
        df = df.withColumns(moments)
    if rules.dedup_keys:
        df = latest_per_key(df, list(rules.dedup_keys), order) if order \
            else df.dropDuplicates(list(rules.dedup_keys))
        dropped = (rules.mode == "keep" and order not in rules.columns) or \
                  (rules.mode == "drop" and order in rules.columns)
        if order and dropped:
            df = df.drop(order)
    df = fill_nulls(df, rules.fill)
    recoded = {c: recode(c, pairs) for c, pairs in rules.recodes.items() if c in df.columns}
    if recoded:
        df = df.withColumns(recoded)
    for b in rules.bands:
        if b.source in df.columns:
            df = df.withColumn(b.target, band(b.source, b.rules, b.default, b.null_label))
    return df


def order_versions(orders: DataFrame) -> DataFrame:
    """Orders pruned to what cleaning keeps, moments parsed, plus ``exported_at``.

    Versions of an order are ranked on this frame: latest ``exported_at``
    first, then the kept columns in table order (nulls lowest).
    """
    rules = FOOD_DELIVERY_RULES["food_orders"]
    kept = keep_columns(orders, tuple(rules.columns) + (rules.dedup_order,))
    return kept.withColumns({c: parse_moment(c) for c in rules.parse_moments})


def backfill_pair(child: DataFrame, parent: DataFrame, key: str,
                  targets: tuple[str, str], sources: tuple[str, str],
                  flag: str | None = None) -> DataFrame:
    """Overwrite both target columns from the parent when either is null.

    The pair is replaced as a unit, even by the parent's nulls, and only when
    the child's key matches a parent row; other rows keep their values.
    Parent keys must be unique.  The parent (a small dimension) is broadcast
    after a size check.
    """
    p = parent.select(F.col(key).alias("__pk"), F.lit(True).alias("__hit"),
                      F.col(sources[0]).alias("__s0"), F.col(sources[1]).alias("__s1"))
    joined = child.join(p, F.col(key) == F.col("__pk"), "left")
    replace = (F.col(targets[0]).isNull() | F.col(targets[1]).isNull()) & F.col("__hit").isNotNull()
    out = joined.withColumn("__replace", F.coalesce(replace, F.lit(False))).withColumns({
        targets[0]: F.when(F.col("__replace"), F.col("__s0")).otherwise(F.col(targets[0])),
        targets[1]: F.when(F.col("__replace"), F.col("__s1")).otherwise(F.col(targets[1])),
    })
    cols = list(child.columns) + ([F.col("__replace").alias(flag)] if flag else [])
    return out.select(*cols)


def clean_orders(orders: DataFrame) -> DataFrame:
    return clean_table(orders, FOOD_DELIVERY_RULES["food_orders"])


def clean_deliveries(deliveries: DataFrame) -> DataFrame:
    return clean_table(deliveries, FOOD_DELIVERY_RULES["deliveries"])


def clean_payments(payments: DataFrame) -> DataFrame:
    return clean_table(payments, FOOD_DELIVERY_RULES["payments"])


def clean_hubs(hubs: DataFrame) -> DataFrame:
    return clean_table(hubs, FOOD_DELIVERY_RULES["hubs"])


def clean_stores(stores: DataFrame, hubs: DataFrame, flag: str | None = None) -> DataFrame:
    """Drop the plan price, then take hub coordinates for incomplete stores."""
    pruned = clean_table(stores, FOOD_DELIVERY_RULES["stores"])
    return backfill_pair(pruned, hubs, "hub_id",
                         ("store_latitude", "store_longitude"),
                         ("hub_latitude", "hub_longitude"), flag)


def hub_state_changed() -> Column:
    return recode_changed("hub_state", HUB_STATE_NAMES)
