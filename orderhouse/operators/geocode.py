"""Offline reverse geocoding as a spatial equi-join on a gazetteer.

The sphere is cut into grids from ``GRID_KM[0]`` down to a few metres: latitude
bands, cut into cells whose width follows ``cos(latitude)``.  Each point looks
up the finest cell around it that holds a place.  That place is not always the
nearest, but none farther away needs to be looked at, so the point is joined
only with places in cells of that grid within its distance.  Crowded areas are
thus searched on small cells and empty ones on large cells.

A cap of angle ``rho`` at latitude ``phi`` is ``asin(sin(rho) / cos(phi))`` wide
to either side; caps that reach a pole take whole bands.  Cells wrap at 180
degrees, so the search is exact everywhere on the sphere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.functions.geo import EARTH_RADIUS_KM, address_city, address_state, haversine_km

SEARCH_RADIUS_KM = 50.0

# Cell heights of the grids, each half of the one before.
GRID_KM = tuple(50.0 / 2**k for k in range(13))


def _grid_angle(grid: Column) -> Column:
    """Cell height of a grid, in radians."""
    return F.lit(GRID_KM[0] / EARTH_RADIUS_KM) / F.pow(F.lit(2.0), grid)


def _band_of(lat: Column, grid: Column) -> Column:
    height = F.degrees(_grid_angle(grid))
    return F.floor((F.least(F.greatest(lat, F.lit(-90.0)), F.lit(90.0)) + 90.0) / height).cast("int")


def _cells_in_band(band: Column, grid: Column) -> Column:
    """Number of cells of a band, each about as wide as high where the band is narrowest."""
    height = _grid_angle(grid)
    edges = [F.abs((band + k) * F.degrees(height) - 90.0) for k in (0, 1)]
    narrowest = F.cos(F.radians(F.least(F.greatest(*edges), F.lit(90.0))))
    width = F.asin(F.least(F.sin(height) / F.greatest(narrowest, F.lit(1e-12)), F.lit(1.0)))
    return F.when(narrowest <= F.sin(height), 1).otherwise(F.floor(F.lit(360.0) / F.degrees(width))).cast("int")


def _cell_at(lon: Column, cells: Column) -> Column:
    return F.floor((lon + 180.0) * cells / 360.0).cast("int")


def with_cells(rows: DataFrame, lat: str, lon: str) -> DataFrame:
    """Each row once for every grid, with ``grid``, ``band`` and ``cell``."""
    found = rows.withColumn("grid", F.explode(F.sequence(F.lit(0), F.lit(len(GRID_KM) - 1))))
    found = found.withColumn("band", _band_of(F.col(lat), F.col("grid"))).withColumn("cells", _cells_in_band(F.col("band"), F.col("grid")))
    return found.withColumn("cell", F.pmod(_cell_at(F.col(lon), F.col("cells")), "cells")).drop("cells")


def reached_cells(points: DataFrame, lat: str, lon: str, reach_km: str) -> DataFrame:
    """Each point once for every cell of its ``grid`` within ``reach_km``, with ``band`` and ``cell``."""
    # A little more than the distance, so that rounding leaves out no cell.
    reach = (F.col(reach_km) + 1e-6) * (1 + 1e-9) / EARTH_RADIUS_KM
    phi, grid, cells = F.col(lat), F.col("grid"), F.col("cells")
    narrow = F.sin(reach) / F.greatest(F.cos(F.radians(phi)), F.lit(1e-12))
    half = F.degrees(F.asin(F.least(narrow, F.lit(1.0))))
    bands = F.sequence(_band_of(phi - F.degrees(reach), grid), _band_of(phi + F.degrees(reach), grid))
    rows = points.withColumns({"half": half, "polar": narrow >= 1}).withColumn("band", F.explode(bands))
    rows = rows.withColumn("cells", _cells_in_band(F.col("band"), grid))
    first, last = _cell_at(F.col(lon) - F.col("half"), cells), _cell_at(F.col(lon) + F.col("half"), cells)
    around = F.when(F.col("polar") | (last - first + 1 >= cells), F.sequence(F.lit(0), cells - 1)).otherwise(
        F.transform(F.sequence(first, last), lambda c: F.pmod(c, cells)))
    return rows.withColumn("cell", F.explode(around)).drop("half", "polar", "cells")


def candidates(points: DataFrame, places: DataFrame, radius_km: float = SEARCH_RADIUS_KM) -> DataFrame:
    """Each of the distinct ``points`` (``lat, lon``) with every place that may be its nearest, at least one row each.

    ``places`` are ``place_id, latitude, longitude`` with no point twice.
    """
    placed = with_cells(places, "latitude", "longitude")
    some = placed.groupBy("grid", "band", "cell").agg(F.min(F.struct("place_id", "latitude", "longitude")).alias("place"))
    finest = F.max(F.when(F.col("place").isNotNull(), F.struct("grid", "place"))).alias("finest")
    known = with_cells(points, "lat", "lon").join(some, ["grid", "band", "cell"], "left").groupBy("lat", "lon").agg(finest)
    distance = haversine_km(F.col("lat"), F.col("lon"), F.col("finest.place.latitude"), F.col("finest.place.longitude"))
    reach = F.least(F.coalesce(distance, F.lit(radius_km)), F.lit(radius_km))
    searches = known.select("lat", "lon", F.coalesce("finest.grid", F.lit(0)).alias("grid"), reach.alias("reach"))
    return reached_cells(searches, "lat", "lon", "reach").join(placed, ["grid", "band", "cell"], "left").select(
        "lat", "lon", "place_id", "latitude", "longitude")


def reverse_geocode(points: DataFrame, places: DataFrame, lat: str = "latitude",
                    lon: str = "longitude", radius_km: float = SEARCH_RADIUS_KM) -> DataFrame:
    """Nearest place within ``radius_km`` of each distinct point.

    Returns ``(lat, lon, place_id, distance_km)``, one row per distinct
    non-null point; ties on distance go to the smaller ``place_id`` and a
    miss gives nulls.  Distances are great-circle on a 6371 km sphere.
    """
    wanted = points.select(F.col(lat).alias("lat"), F.col(lon).alias("lon")).dropna().distinct()
    usable = places.select("place_id", "latitude", "longitude").dropna().groupBy("latitude", "longitude").agg(
        F.min("place_id").alias("place_id"))
    pairs = candidates(wanted, usable, radius_km).withColumn(
        "d", haversine_km(F.col("lat"), F.col("lon"), F.col("latitude"), F.col("longitude")))
    nearest = F.min(F.when(F.col("d") <= radius_km, F.struct("d", "place_id"))).alias("best")
    return pairs.groupBy("lat", "lon").agg(nearest).select(
        F.col("lat").alias(lat), F.col("lon").alias(lon), F.col("best.place_id").alias("place_id"), F.col("best.d").alias("distance_km"))


def resolve_address(places: DataFrame) -> DataFrame:
    """One city and one state per place from its address struct."""
    return places.select("place_id", address_city(F.col("address")).alias("city"),
                         address_state(F.col("address")).alias("state"))


def pending_filter(city: str = "store_city", state: str = "store_state",
                   lat: str = "store_latitude") -> Column:
    """Rows still to enrich: city or state missing, and a latitude present."""
    return (F.col(city).isNull() | F.col(state).isNull()) & F.col(lat).isNotNull()


def pending_stores(stores: DataFrame) -> DataFrame:
    return stores.where(pending_filter()).select("store_id", "store_latitude", "store_longitude")


def geocode_matches(stores: DataFrame, places: DataFrame,
                    radius_km: float = SEARCH_RADIUS_KM) -> DataFrame:
    """Resolved (lat, lon, city, state) for each distinct pending point with a hit."""
    pending = stores.where(pending_filter() & F.col("store_longitude").isNotNull())
    hits = reverse_geocode(pending, places, "store_latitude", "store_longitude", radius_km) \
        .where(F.col("place_id").isNotNull())
    names = resolve_address(places)
    return hits.join(names, "place_id", "inner").select(
        "store_latitude", "store_longitude",
        F.col("city").alias("__city"), F.col("state").alias("__state"),
        F.lit(True).alias("__hit"))


def enrich_geography(stores: DataFrame, places: DataFrame,
                     radius_km: float = SEARCH_RADIUS_KM, flag: str | None = None) -> DataFrame:
    """Give pending stores the city and state of the nearest place.

    A hit overwrites both fields, even with null; misses and finished stores
    keep their values.  The result has the input's columns, so running it
    again changes nothing.  With ``flag`` set, a column tells 'hit', 'miss'
    or null (not pending).
    """
    matches = geocode_matches(stores, places, radius_km)
    pend = pending_filter()
    joined = stores.withColumn("__pending", pend).join(
        matches, ["store_latitude", "store_longitude"], "left")
    hit = F.col("__pending") & F.col("__hit").isNotNull()
    out = joined.withColumns({
        "store_city": F.when(hit, F.col("__city")).otherwise(F.col("store_city")),
        "store_state": F.when(hit, F.col("__state")).otherwise(F.col("store_state")),
    })
    cols = [F.col(c) for c in stores.columns]
    if flag:
        cols.append(F.when(hit, F.lit("hit")).when(F.col("__pending"), F.lit("miss")).alias(flag))
    return out.select(*cols)
