"""Named geography jobs: gazetteer lookups and store enrichment."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderhouse.operators import cleaning
from orderhouse.operators.geocode import (
    enrich_geography, pending_stores, resolve_address, reverse_geocode)
from orderhouse.plans.staging import CLEAN_STORES_SQL
from orderhouse.sources.store import TableStore
from orderhouse.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)

HAVERSINE_SQL = ("2 * 6371.0 * asin(sqrt(least(1.0, greatest(0.0, "
                 "pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
                 "* pow(sin(radians({lon2} - {lon1}) / 2), 2)))))")

_DIST = HAVERSINE_SQL.format(lat1="p.latitude", lon1="p.longitude", lat2="g.latitude", lon2="g.longitude")

REVERSE_GEOCODE_SQL = f"""
WITH pts AS (SELECT DISTINCT store_latitude AS latitude, store_longitude AS longitude FROM stores
             WHERE store_latitude IS NOT NULL AND store_longitude IS NOT NULL),
d AS (SELECT p.latitude, p.longitude, g.place_id, {_DIST} AS dist FROM pts p, places g),
best AS (SELECT latitude, longitude, arg_min(place_id, (dist, place_id)) AS place_id,
                min(dist) AS distance_km
         FROM d WHERE dist <= 50 GROUP BY latitude, longitude)
SELECT p.latitude, p.longitude, b.place_id, b.distance_km
FROM pts p LEFT JOIN best b ON p.latitude = b.latitude AND p.longitude = b.longitude"""

RESOLVE_ADDRESS_SQL = """
SELECT place_id,
       coalesce(nullif(address.city, ''), nullif(address.town, ''), nullif(address.village, ''),
                nullif(address.municipality, ''), nullif(address.county, '')) AS city,
       address.state AS state
FROM places"""

PENDING_GEOCODE_STORES_SQL = f"""
SELECT store_id, store_latitude, store_longitude FROM ({CLEAN_STORES_SQL})
WHERE (store_city IS NULL OR store_state IS NULL) AND store_latitude IS NOT NULL"""

ENRICH_STORE_GEOGRAPHY_SQL = f"""
WITH s AS ({CLEAN_STORES_SQL}),
pts AS (SELECT DISTINCT store_latitude AS latitude, store_longitude AS longitude FROM s
        WHERE (store_city IS NULL OR store_state IS NULL) AND store_latitude IS NOT NULL
          AND store_longitude IS NOT NULL),
d AS (SELECT p.latitude, p.longitude, g.place_id, {_DIST} AS dist FROM pts p, places g),
best AS (SELECT latitude, longitude, arg_min(place_id, (dist, place_id)) AS place_id
         FROM d WHERE dist <= 50 GROUP BY latitude, longitude),
hit AS (SELECT b.latitude, b.longitude, a.city, a.state
        FROM best b JOIN ({RESOLVE_ADDRESS_SQL}) a ON a.place_id = b.place_id)
SELECT s.store_id, s.hub_id, s.store_name, s.store_segment, s.store_latitude, s.store_longitude,
       CASE WHEN h.latitude IS NOT NULL AND (s.store_city IS NULL OR s.store_state IS NULL)
            THEN h.city ELSE s.store_city END AS store_city,
       CASE WHEN h.latitude IS NOT NULL AND (s.store_city IS NULL OR s.store_state IS NULL)
            THEN h.state ELSE s.store_state END AS store_state
FROM s LEFT JOIN hit h ON s.store_latitude = h.latitude AND s.store_longitude = h.longitude"""


def reverse_geocode_job(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest gazetteer place within 50 km of each distinct store location."""
    t = read_tables(spark, folder, "stores", "places")
    return reverse_geocode(t["stores"], t["places"], "store_latitude", "store_longitude") \
        .withColumnsRenamed({"store_latitude": "latitude", "store_longitude": "longitude"})


def resolve_address_job(spark: SparkSession, folder: str) -> DataFrame:
    """One city and one state per gazetteer place."""
    return resolve_address(read_table(spark, folder, "places"))


def pending_geocode_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned stores that still need a city or state and have a latitude."""
    t = read_tables(spark, folder, "stores", "hubs")
    return pending_stores(cleaning.clean_stores(t["stores"], t["hubs"]))


def enrich_store_geography(spark: SparkSession, folder: str) -> DataFrame:
    """Geocode pending stores and publish the store table; logs hits and misses."""
    t = read_tables(spark, folder, "stores", "hubs", "places")
    enriched = enrich_geography(cleaning.clean_stores(t["stores"], t["hubs"]), t["places"],
                                flag="__geo")
    obs = Observation("geocoding")
    enriched = enriched.observe(obs, F.count_if(F.col("__geo") == "hit").alias("hits"),
                                F.count_if(F.col("__geo") == "miss").alias("misses")).drop("__geo")
    store = TableStore.default(spark)
    store.publish("clean_stores", enriched)
    log.info("enrich_store_geography: %d hits, %d misses", obs.get["hits"], obs.get["misses"])
    return store.table("clean_stores")
