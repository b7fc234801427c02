"""Named store-segmentation jobs: k-means clusters, the k sweep and scores.

Points are stores after cleaning (hub coordinates backfilled) with both
coordinates, in unscaled degrees, (0, 0) included.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.operators import cleaning
from orderhouse.operators import kmeans as km
from orderhouse.operators import silhouette as sil
from orderhouse.plans.loads import facts_from_raw
from orderhouse.plans.staging import CLEAN_STORES_SQL
from orderhouse.sources.store import materialize
from orderhouse.sources.tables import read_table

log = logging.getLogger(__name__)

CHOSEN_K = 4
SWEEP_KS = tuple(range(2, 11))
N_STARTS = 10
MAX_ITER = 300
# Points scored at first by the silhouette estimate, and its relative error.
SILHOUETTE_PILOT = 2000
SILHOUETTE_ERROR = 0.05

_HUB_POINTS_SQL = f"""
SELECT store_id, hub_id, store_latitude AS lat, store_longitude AS lon FROM ({CLEAN_STORES_SQL})
WHERE store_latitude IS NOT NULL AND store_longitude IS NOT NULL AND hub_id IS NOT NULL"""

CLUSTER_INERTIA_SQL = f"""
SELECT hub_id, count(*) AS n_stores, avg(lat) AS centroid_latitude, avg(lon) AS centroid_longitude,
       count(*) * (var_pop(lat) + var_pop(lon)) AS inertia
FROM ({_HUB_POINTS_SQL}) GROUP BY hub_id"""

SILHOUETTE_SCORE_SQL = f"""
WITH p AS ({_HUB_POINTS_SQL}),
sz AS (SELECT hub_id, count(*) AS n FROM p GROUP BY hub_id),
d AS (SELECT a.store_id, a.hub_id AS own, b.hub_id AS label,
             sum(sqrt(pow(a.lat - b.lat, 2) + pow(a.lon - b.lon, 2))) AS s
      FROM p a, p b GROUP BY 1, 2, 3),
pt AS (SELECT d.store_id,
              max(CASE WHEN d.label = d.own THEN d.s / nullif(sz.n - 1, 0) END) AS a,
              max(CASE WHEN d.label = d.own THEN sz.n END) AS n_own,
              min(CASE WHEN d.label <> d.own THEN d.s / sz.n END) AS b
       FROM d JOIN sz ON sz.hub_id = d.label GROUP BY d.store_id),
s AS (SELECT CASE WHEN n_own <= 1 OR b IS NULL THEN 0.0 WHEN a = 0 AND b = 0 THEN 0.0
                  ELSE (b - a) / greatest(a, b) END AS s FROM pt)
SELECT (SELECT count(*) FROM p) AS n_points, (SELECT count(DISTINCT hub_id) FROM p) AS n_labels,
       avg(s) AS silhouette FROM s"""


def located_stores(spark: SparkSession, folder: str) -> DataFrame:
    stores = cleaning.clean_stores(read_table(spark, folder, "stores"), read_table(spark, folder, "hubs"))
    return stores.where(F.col("store_latitude").isNotNull() & F.col("store_longitude").isNotNull())


def _points(spark: SparkSession, folder: str) -> DataFrame:
    return km.points_frame(located_stores(spark, folder), "store_id", "store_latitude", "store_longitude")


def _final_model(spark: SparkSession, folder: str) -> tuple[DataFrame, km.KMeansResult]:
    stores = materialize(located_stores(spark, folder).select(
        "store_id", "store_name", "store_latitude", "store_longitude"))
    pts = km.points_frame(stores, "store_id", "store_latitude", "store_longitude")
    (best,) = km.fit_runs(pts, [CHOSEN_K], N_STARTS, MAX_ITER)
    return stores, best


def store_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every located store with its cluster (k = 4, best of 10 starts)."""
    stores, best = _final_model(spark, folder)
    log.info("store_clusters: centres %s, cost %.6f", best.centers.tolist(), best.cost)
    return km.assign(stores, best, "store_latitude", "store_longitude").select(
        "store_id", "store_name", "store_latitude", "store_longitude", "cluster")


def kmeans_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Centre and size of each store cluster."""
    labelled = store_clusters(spark, folder)
    return km.centroids(labelled, "cluster", "store_latitude", "store_longitude").select(
        "cluster", "centroid_latitude", "centroid_longitude", "n_stores")


def kmeans_k_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Inertia and exact silhouette of the best k-means run for k = 2..10."""
    pts = materialize(_points(spark, folder))
    results = km.fit_runs(pts, list(SWEEP_KS), N_STARTS, MAX_ITER)
    labelled = pts.withColumns({f"k{r.k}": km.nearest_center(r.centers) for r in results})
    scores = sil.mean_silhouette(labelled, [f"k{r.k}" for r in results])
    ks = spark.createDataFrame([(i, r.k, float(r.cost)) for i, r in enumerate(results)],
                               "labeling int, k int, inertia double")
    return ks.join(scores, "labeling").select("k", "inertia", "silhouette")


def suggest_k(spark: SparkSession, folder: str) -> DataFrame:
    """Elbow and silhouette peak of the sweep; four stays the chosen k."""
    return km.elbow_and_peak(kmeans_k_sweep(spark, folder)).withColumn(
        "chosen_k", F.lit(CHOSEN_K))


def _hub_points(spark: SparkSession, folder: str) -> DataFrame:
    return located_stores(spark, folder).where(F.col("hub_id").isNotNull()).select(
        F.col("store_id").alias("id"), F.col("store_latitude").alias("lat"),
        F.col("store_longitude").alias("lon"), "hub_id")


def cluster_inertia(spark: SparkSession, folder: str) -> DataFrame:
    """Size, centroid and inertia of the stores of each hub."""
    return km.group_inertia(_hub_points(spark, folder), "hub_id", "lat", "lon")


def silhouette_score(spark: SparkSession, folder: str) -> DataFrame:
    """Exact mean silhouette of stores labelled by hub."""
    pts = materialize(_hub_points(spark, folder))
    scores = sil.mean_silhouette(pts, ["hub_id"])
    counts = pts.agg(F.count(F.lit(1)).alias("n_points"), F.count_distinct("hub_id").alias("n_labels"))
    return _one_row(counts, scores.select("silhouette"))


def _one_row(counts: DataFrame, value: DataFrame) -> DataFrame:
    """Attach a one-row value frame to a one-row counts frame."""
    c = counts.withColumn("__k", F.lit(1))
    v = value.withColumn("__k", F.lit(1))
    return c.join(v, "__k", "left").drop("__k")


def silhouette_sample_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Hub-labelled silhouette estimated from a hash sample scored against all points.

    The scores of a first sample tell how many points are needed for an error
    of three standard errors within ``SILHOUETTE_ERROR`` of the estimate.
    """
    pts = materialize(_hub_points(spark, folder))
    n = max(pts.count(), 1)
    pilot = sil.silhouettes(pts, ["hub_id"], left=sil.hash_sample(pts, min(1.0, SILHOUETTE_PILOT / n)))
    mean, spread = pilot.agg(F.coalesce(F.avg("s"), F.lit(0.0)), F.coalesce(F.stddev("s"), F.lit(0.0))).first()
    needed = (3 * spread / (SILHOUETTE_ERROR * abs(mean))) ** 2 if mean else n
    sample = sil.hash_sample(pts, min(1.0, max(needed, SILHOUETTE_PILOT) / n))
    scores = sil.mean_silhouette(pts, ["hub_id"], left=sample).select(
        F.col("n_scored").alias("sample_size"), F.col("silhouette").alias("silhouette_estimate"))
    counts = pts.agg(F.count(F.lit(1)).alias("n_points"), F.count_distinct("hub_id").alias("n_labels"))
    return _one_row(counts, scores).select("n_points", "n_labels", "sample_size", "silhouette_estimate")


def store_cluster_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Store count, order count and order value per store cluster."""
    clusters = store_clusters(spark, folder).select("store_id", "cluster")
    per_store = facts_from_raw(spark, folder).groupBy("store_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("order_amount").alias("amt"),
        F.count("order_amount").alias("n_amt"))
    j = clusters.join(per_store, "store_id", "left")
    g = j.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n_stores"), F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_orders"),
        F.coalesce(F.sum("amt"), F.lit(0.0)).alias("revenue"), F.sum("n_amt").alias("__na"))
    return g.select("cluster", "n_stores", "n_orders", "revenue",
                    F.try_divide(F.col("revenue"), F.col("__na")).alias("avg_order_amount"))
