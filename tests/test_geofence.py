import json
from collections import Counter
import math
import random

from pyspark.sql import functions as F

from wellspring.operators import geofence as G
from wellspring.sources import places

FENCE = "name string, kind string, geometry_type string, lat double, lon double, radius_m double, " \
        "lon_min double, lon_max double, lat_min double, lat_max double"
PING = "user string, device string, timestamp timestamp, lat double, lon double"


def circle(name, kind, lat, lon, r):
    return (name, kind, "circle", float(lat), float(lon), float(r), None, None, None, None)


def rect(name, kind, lon_min, lon_max, lat_min, lat_max):
    return (name, kind, "rectangle", None, None, None, float(lon_min), float(lon_max), float(lat_min), float(lat_max))


def hav(a1, o1, a2, o2):
    p1, p2 = math.radians(a1), math.radians(a2)
    a = math.sin(math.radians(a2 - a1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(o2 - o1) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(a))


def test_corner_point_is_inside_and_null_coordinates_stay(spark):
    fences = spark.createDataFrame([rect("R", "area", 0.0, 10.0, 0.0, 10.0)], FENCE)
    pings = spark.createDataFrame([("u", "d", None, 10.0, 10.0), ("u", "d", None, None, 5.0)], PING)
    out = sorted(G.annotate_pings(pings, fences).collect(), key=lambda r: r.lat is None)
    assert out[0].area == "R" and out[0].point_of_interest == []
    assert out[1].area is None and out[1].point_of_interest == []


def test_grid_join_equals_cross_join(spark):
    rnd = random.Random(3)
    fences = [circle(f"c{i}", "point-of-interest", rnd.uniform(-60, 60), rnd.uniform(-179, 179), rnd.choice([50, 500, 5e4, 2e6]))
              for i in range(40)]
    fences += [circle("pole", "point-of-interest", 89.9, 0.0, 50_000.0), circle("dateline", "region", 0.0, 179.99, 20_000.0)]
    for i in range(40):
        lo, la = rnd.uniform(-170, 160), rnd.uniform(-60, 50)
        fences.append(rect(f"r{i}", rnd.choice(["area", "region", "territory"]), lo, lo + rnd.choice([0.01, 1, 10]), la, la + rnd.choice([0.01, 1, 10])))
    pings = []
    for i in range(1500):
        f = rnd.choice(fences)
        if f[2] == "circle":
            lat, lon = f[3] + rnd.uniform(-0.05, 0.05), f[4] + rnd.uniform(-0.05, 0.05)
        else:
            lat, lon = rnd.uniform(f[8], f[9]), rnd.uniform(f[6], f[7])
        pings.append(("u", "d", None, lat, ((lon + 180) % 360) - 180))
    pings += [("u", "d", None, 89.95, 120.0), ("u", "d", None, 0.0, -179.995)]
    fdf, pdf = spark.createDataFrame(fences, FENCE), spark.createDataFrame(pings, PING)
    matched = G.with_matching_fences(pdf, fdf).collect()
    got = sorted((r.lat, r.lon, f.name) for r in matched for f in r["_fences"])
    want = []
    for _, _, _, lat, lon in pings:
        for f in fences:
            if f[2] == "circle" and hav(lat, lon, f[3], f[4]) <= f[5]:
                want.append((lat, lon, f[0]))
            if f[2] == "rectangle" and f[8] <= lat <= f[9] and f[6] <= lon <= f[7]:
                want.append((lat, lon, f[0]))
    assert got == sorted(want)
    assert any(n == "pole" for _, _, n in got) and any(n == "dateline" for _, _, n in got)
    # The same answer when the cell table is too large to broadcast.
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = G.with_matching_fences(pdf, fdf, max_broadcast_bytes=0)
        assert "BroadcastHashJoin" not in shuffled._jdf.queryExecution().executedPlan().toString()
        assert sorted((r.lat, r.lon, f.name) for r in shuffled.collect() for f in r["_fences"]) == got
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_overlaps_strict_and_once(spark):
    fences = spark.createDataFrame([
        rect("A", "area", 0, 10, 0, 10), rect("B", "area", 5, 15, 5, 15), rect("C", "area", 10, 20, 0, 10),
        rect("D", "region", 5, 15, 5, 15), rect("E", None, 0, 1, 0, 1), rect("F", None, 0.5, 2, 0.5, 2),
        rect("A", "area", 0, 10, 0, 10), circle("Z", "area", 5.0, 5.0, 1e6),
    ], FENCE)
    with_id = fences.withColumn("fence_id", F.monotonically_increasing_id())
    got = Counter(tuple(r) for r in G.rectangle_overlaps(with_id, id_col="fence_id").collect())
    assert got == Counter({("area", "A", "B"): 2, ("area", "B", "C"): 1, ("area", "A", "A"): 1, (None, "E", "F"): 1})


def test_overlaps_equal_brute_force(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(120):
        lo, la = rnd.uniform(0, 5), rnd.uniform(0, 5)
        w = rnd.choice([0.001, 0.05, 0.5, 3])
        rows.append(rect(f"n{i:03d}", rnd.choice(["area", "region"]), lo, lo + w, la, la + w))
    got = sorted(tuple(r) for r in G.rectangle_overlaps(spark.createDataFrame(rows, FENCE)).collect())
    want = sorted(
        (a[1], min(a[0], b[0]), max(a[0], b[0]))
        for i, a in enumerate(rows) for b in rows[i + 1:]
        if a[1] == b[1] and a[6] < b[7] and b[6] < a[7] and a[8] < b[9] and b[8] < a[9]
    )
    assert got == want


def test_feature_rules(spark):
    def poly(ring, name="p", kind="area", extra=None):
        rings = [ring] + (extra or [])
        return {"type": "Feature", "properties": {"name": name, "kind": kind}, "geometry": {"type": "Polygon", "coordinates": rings}}

    square = [[0, 0], [1, 0], [1, 1], [0, 1], [0, 0]]
    features = [
        poly(square, "square"),
        poly([[0, 0], [1, 1], [1, 0], [0, 1], [0, 0]], "bowtie"),
        poly([[0, 0], [2, 0], [1.5, 1], [0.5, 1], [0, 0]], "trapezoid"),
        poly([[0, 0], [1, 0], [1, 1], [0, 1], [0, 0.5]], "open"),
        poly([[0, 0], [1, 0], [1, 0], [0, 1], [0, 0]], "repeated"),
        poly(square, "holed", extra=[square]),
        {"type": "Feature", "properties": {"name": "line"}, "geometry": {"type": "LineString", "coordinates": square}},
        {"type": "Feature", "properties": {"name": "", "kind": "area"}, "geometry": {"type": "Point", "coordinates": [1, 2]}},
        {"type": "Feature", "properties": {"name": " ", "kind": "Area", "radius_m": -5}, "geometry": {"type": "Point", "coordinates": [1, 2]}},
        {"type": "Feature", "properties": {"name": "c"}, "geometry": {"type": "Point", "coordinates": [100.5, 13.7]}},
    ]
    files = spark.createDataFrame([("f.geojson", json.dumps({"type": "FeatureCollection", "features": features}))], "path string, content string")
    accepted = {r.name: r for r in places.points_of_interest(files).collect()}
    assert set(accepted) == {"square", "bowtie", " ", "c"}
    assert (accepted["square"].lon_min, accepted["square"].lat_max) == (0.0, 1.0)
    assert accepted[" "].radius_m == -5.0 and accepted[" "].kind == "Area"
    assert (accepted["c"].lat, accepted["c"].lon, accepted["c"].radius_m) == (13.7, 100.5, None)
    rejected = sorted(r.name for r in places.rejected_features(files).collect())
    assert rejected == ["<unnamed>", "holed", "line", "open", "repeated", "trapezoid"]


def test_crowded_cells_join_fences_as_rows(spark):
    """Ten thousand made-up fences around one spot, and a rectangle around the world."""
    none = (None, None, None, None)
    rows = [(f"c{i}", "area", "circle", 10.0, 20.0, float(i % 100), *none) for i in range(10_000)]
    rows.append(("world", "region", "rectangle", None, None, None, -180.0, 180.0, -90.0, 90.0))
    schema = "name string, kind string, geometry_type string, lat double, lon double, radius_m double, lon_min double, lon_max double, lat_min double, lat_max double"
    fences = spark.createDataFrame(rows, schema)
    pings = spark.createDataFrame([(1, 10.0, 20.0), (2, 10.0, 20.0004), (3, -50.0, 0.0), (4, None, 0.0)], "id int, lat double, lon double")
    found = {r.id: len(r.f) for r in G.with_matching_fences(pings, fences, "f").collect()}
    near = sum(1 for i in range(10_000) if i % 100 >= 43.8)  # 0.0004 degrees are 43.8 m there
    assert found == {1: 10_001, 2: near + 1, 3: 1, 4: 0}


def test_a_rectangle_around_all_others_meets_each_once(spark):
    rows = [(f"r{i}", "area", "rectangle", i * 0.01, i * 0.01 + 0.005, 1.0, 1.005) for i in range(500)] + [("all", "area", "rectangle", -179.0, 179.0, -89.0, 89.0)]
    fences = spark.createDataFrame(rows, "name string, kind string, geometry_type string, lon_min double, lon_max double, lat_min double, lat_max double")
    found = [tuple(r) for r in G.rectangle_overlaps(fences).collect()]
    assert sorted(found) == sorted(("area", "all", f"r{i}") for i in range(500))
