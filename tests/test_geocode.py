"""The grid join finds exactly the brute-force nearest place, everywhere on the sphere."""

from __future__ import annotations

import math
import random

from orderhouse.operators.geocode import candidates, enrich_geography, reverse_geocode

R = 6371.0


def _hav(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
    return 2 * R * math.asin(math.sqrt(min(1.0, max(0.0, h))))


def _brute(points, places, radius=50.0):
    out = {}
    for lat, lon in points:
        best = None
        for pid, plat, plon in places:
            d = _hav(lat, lon, plat, plon)
            if d <= radius and (best is None or (d, pid) < best):
                best = (d, pid)
        out[(lat, lon)] = best[1] if best else None
    return out


def test_grid_join_equals_brute_force(spark):
    rnd = random.Random(5)
    centres = [(-23.5, -46.6), (0.0, 179.9), (0.0, -179.95), (89.8, 10.0), (-89.9, -120.0), (60.0, 0.0)]
    places, points = [], []
    pid = 100
    for clat, clon in centres:
        for _ in range(40):
            lat = max(-90.0, min(90.0, clat + rnd.uniform(-0.8, 0.8)))
            lon = ((clon + rnd.uniform(-1.5, 1.5) + 180.0) % 360.0) - 180.0
            places.append((pid, lat, lon))
            pid += 1
        for _ in range(15):
            lat = max(-90.0, min(90.0, clat + rnd.uniform(-1.0, 1.0)))
            lon = ((clon + rnd.uniform(-2.0, 2.0) + 180.0) % 360.0) - 180.0
            points.append((lat, lon))
    # two places sharing a point: the smaller id wins
    places += [(7, -23.5, -46.6), (3, -23.5, -46.6)]
    points += [(-23.5, -46.6), (10.0, 10.0)]
    pdf = spark.createDataFrame(places, "place_id long, latitude double, longitude double")
    qdf = spark.createDataFrame(points + [(None, 1.0)], "latitude double, longitude double")
    got = {(r["latitude"], r["longitude"]): r["place_id"] for r in reverse_geocode(qdf, pdf).collect()}
    assert got == _brute(points, places)
    assert got[(-23.5, -46.6)] == 3 and got[(10.0, 10.0)] is None


def test_enrichment_overwrites_pending_stores_only(spark):
    stores = spark.createDataFrame([
        (1, -23.50, -46.60, None, None),        # pending, hit
        (2, -23.50, -46.60, "Santos", "SP"),    # finished: untouched
        (3, -23.50, None, None, "x"),           # pending, no longitude: miss
        (4, 10.0, 10.0, "", None),              # pending, far from any place: miss
        (5, -23.51, -46.61, "Old", None),       # pending, hit whose address has no city
    ], "store_id long, store_latitude double, store_longitude double, store_city string, store_state string")
    addr = "struct<city:string,town:string,village:string,municipality:string,county:string,state:string>"
    places = spark.createDataFrame([
        (1, -23.501, -46.601, ("", "Vila", None, None, None, "São Paulo")),
        (2, -23.512, -46.612, (None, None, None, None, None, None)),
    ], f"place_id long, latitude double, longitude double, address {addr}")
    out = {r["store_id"]: (r["store_city"], r["store_state"], r["geo"])
           for r in enrich_geography(stores, places, flag="geo").collect()}
    assert out == {1: ("Vila", "São Paulo", "hit"), 2: ("Santos", "SP", None), 3: (None, "x", "miss"),
                   4: ("", None, "miss"), 5: (None, None, "hit")}


def test_crowded_areas_are_searched_on_small_cells(spark):
    """Thousands of points and places within a kilometre, besides a few far apart."""
    rnd = random.Random(9)
    per_point = []
    for n in (1000, 4000):
        spots = [(i, -23.5 + rnd.random() * 0.009, -46.6 + rnd.random() * 0.009) for i in range(2 * n)]
        spots += [(-i, -20.0 - i, -50.0 + i) for i in range(1, 20)]
        places = spark.createDataFrame(spots[::2], "place_id long, latitude double, longitude double")
        points = spark.createDataFrame([s[1:] for s in spots[1::2]], "lat double, lon double")
        per_point.append(candidates(points, places).count() / n)
        if n == 1000:
            got = {(r.lat, r.lon): r.place_id for r in reverse_geocode(points, places, "lat", "lon").collect()}
            assert got == _brute([s[1:] for s in spots[1::2]], spots[::2])
    assert per_point[1] < 1.3 * per_point[0] < 60
