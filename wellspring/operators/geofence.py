"""Matching pings to geofences without a cross join.

Fences are registered in a multi-level grid: level ``k`` has square cells of
``360 / 2**k`` degrees, and each fence uses a level whose cell is at least a
quarter as wide as the fence's bounding box, so it covers at most 25 cells and
few other fences share them.
A ping computes its cell on every level in use and joins the fence cells of
that level on the cell key; the exact predicate (great-circle distance for
circles, inclusive bounds for rectangles) is then applied to the few
candidates. Longitude cells wrap around the antimeridian.

The fence side is broadcast only after its size in bytes is estimated and
found within a bound; past it the same joins run as shuffle joins, where
adaptive execution splits cells that hold very many pings.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspring.functions.geo import EARTH_RADIUS_M, haversine_m
from wellspring.sources.scratch import written

MAX_LEVEL = 20

# Levels in use are multiples of this step: fewer levels mean fewer joins per
# ping, at the price of somewhat coarser cells (more candidates per cell).
LEVEL_STEP = 2

# Levels so coarse that their cells are split, and into how many parts.
COARSE_LEVELS, COARSE_PARTS = 6, 32

# Estimated size in bytes up to which the fence cell table is broadcast to
# every task; larger catalogues are joined with shuffles.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024

# Fences in one cell up to which they are tested as a list.
CELL_MAX_FENCES = 1000

# Estimated bytes of one fence entry besides its name and kind text: seven
# doubles, the geometry type and row overhead.
_FENCE_FIXED_BYTES = 7 * 8 + 16 + 32

FENCE_STRUCT_FIELDS = (
    "name", "kind", "geometry_type", "lat", "lon", "radius_m", "lon_min", "lon_max", "lat_min", "lat_max",
)


def _bbox(fences: DataFrame) -> DataFrame:
    """Bounding box in degrees of every fence that can match anything."""
    r = F.col("radius_m") / F.lit(EARTH_RADIUS_M)
    lat0 = F.radians(F.col("lat"))
    margin = F.lit(1e-9)
    half_lat = F.degrees(r) + margin
    ratio = F.sin(F.least(r, F.lit(math.pi / 2))) / F.cos(lat0)
    half_lon = F.when((F.cos(lat0) > 0) & (ratio < 1) & (r < F.lit(math.pi / 2)), F.degrees(F.asin(ratio)) + margin)
    circle = F.col("geometry_type") == "circle"
    usable = F.when(
        circle,
        F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("radius_m").isNotNull() & (F.col("radius_m") >= 0),
    ).otherwise(
        F.col("lon_min").isNotNull() & F.col("lon_max").isNotNull() & F.col("lat_min").isNotNull()
        & F.col("lat_max").isNotNull() & (F.col("lon_min") <= F.col("lon_max")) & (F.col("lat_min") <= F.col("lat_max"))
    )
    return fences.filter(F.coalesce(usable, F.lit(False))).select(
        *FENCE_STRUCT_FIELDS,
        F.when(circle, F.col("lat") - half_lat).otherwise(F.col("lat_min")).alias("_lat_lo"),
        F.when(circle, F.col("lat") + half_lat).otherwise(F.col("lat_max")).alias("_lat_hi"),
        F.when(circle, F.coalesce(F.col("lon") - half_lon, F.lit(-180.0))).otherwise(F.col("lon_min")).alias("_lon_lo"),
        F.when(circle, F.coalesce(F.col("lon") + half_lon, F.lit(180.0))).otherwise(F.col("lon_max")).alias("_lon_hi"),
    )


def _cell_deg(level: Column) -> Column:
    return F.lit(360.0) / F.pow(F.lit(2.0), level)


def _lon_cell(lon: Column, level: Column) -> Column:
    return F.pmod(F.floor((lon + F.lit(180.0)) / _cell_deg(level)), F.pow(F.lit(2), level).cast("long")).cast("long")


def _lat_cell(lat: Column, level: Column) -> Column:
    return F.floor((lat + F.lit(90.0)) / _cell_deg(level)).cast("long")


def fence_cells(fences: DataFrame) -> DataFrame:
    """One row per (level, lon cell, lat cell, fence) the fence may touch."""
    boxed = _bbox(fences)
    extent = F.greatest(F.col("_lon_hi") - F.col("_lon_lo"), F.col("_lat_hi") - F.col("_lat_lo"))
    finest = F.least(F.lit(MAX_LEVEL), F.greatest(F.lit(0), F.floor(F.log2(F.lit(360.0) / extent))))
    finer = F.least(F.lit(MAX_LEVEL), finest - F.pmod(finest, F.lit(LEVEL_STEP)) + F.lit(LEVEL_STEP))
    level = F.when(extent <= 0, F.lit(MAX_LEVEL)).otherwise(finer).cast("int")
    with_level = boxed.withColumn("level", level)
    lv = F.col("level")
    xs = F.sequence(
        F.floor((F.col("_lon_lo") + 180.0) / _cell_deg(lv)).cast("long"),
        F.floor((F.col("_lon_hi") + 180.0) / _cell_deg(lv)).cast("long"),
    )
    ys = F.sequence(_lat_cell(F.col("_lat_lo"), lv), _lat_cell(F.col("_lat_hi"), lv))
    wrap = F.pow(F.lit(2), lv).cast("long")
    cells = F.array_distinct(F.flatten(F.transform(
        xs, lambda x: F.transform(ys, lambda y: F.struct(F.pmod(x, wrap).alias("cx"), y.alias("cy")))
    )))
    fence = F.struct(*[F.col(c) for c in FENCE_STRUCT_FIELDS])
    return with_level.select("level", F.explode(cells).alias("cell"), fence.alias("fence")).select(
        "level", F.col("cell.cx").alias("cx"), F.col("cell.cy").alias("cy"), "fence"
    )


def _contains(f: Column, lat: Column, lon: Column) -> Column:
    circle = (f["geometry_type"] == "circle") & (haversine_m(lat, lon, f["lat"], f["lon"]) <= f["radius_m"])
    rect = (
        (f["geometry_type"] == "rectangle")
        & (f["lat_min"] <= lat) & (lat <= f["lat_max"])
        & (f["lon_min"] <= lon) & (lon <= f["lon_max"])
    )
    return F.coalesce(circle | rect, F.lit(False))


def with_matching_fences(
    pings: DataFrame, fences: DataFrame, out: str = "_fences", max_broadcast_bytes: int | None = None
) -> DataFrame:
    """``pings`` with an array column ``out`` of the fences containing each
    ping (empty without coordinates). Every ping row is kept as it is.

    In a small catalogue without crowded cells the fences of a cell make one
    array, so each ping joins at most one row per grid level. Otherwise fences
    are joined as rows.
    """
    # The cells feed several joins: they are stored once, so the fences are
    # parsed a single time.
    cells = written(fence_cells(fences), "fence-cells")
    text = F.coalesce(F.octet_length("fence.name"), F.lit(0)) + F.coalesce(F.octet_length("fence.kind"), F.lit(0))
    per_level = cells.groupBy("level", "cx", "cy").agg(F.count(F.lit(1)).alias("fences"), F.sum(text + F.lit(_FENCE_FIXED_BYTES)).alias("bytes"))
    stats = per_level.groupBy("level").agg(F.max("fences").alias("fences"), F.sum("bytes").alias("bytes")).collect()
    levels = [r["level"] for r in stats]
    bound = BROADCAST_MAX_BYTES if max_broadcast_bytes is None else max_broadcast_bytes
    if levels and (sum(r["bytes"] for r in stats) > bound or max(r["fences"] for r in stats) > CELL_MAX_FENCES):
        return _matches_by_shuffle(pings, cells, sorted(levels), out)
    per_cell = written(cells.groupBy("level", "cx", "cy").agg(F.collect_list("fence").alias("_cands")), "fence-lists")
    per_cell = F.broadcast(per_cell)
    lat, lon = F.col("lat"), F.col("lon")
    out_df = pings
    cand_cols = []
    for k in sorted(levels):
        kx, ky, kc = f"_cx{k}", f"_cy{k}", f"_cands{k}"
        lvl = F.lit(k)
        side = per_cell.filter(F.col("level") == k).select(
            F.col("cx").alias(kx), F.col("cy").alias(ky), F.col("_cands").alias(kc)
        )
        out_df = out_df.withColumns({kx: _lon_cell(lon, lvl), ky: _lat_cell(lat, lvl)}).join(side, [kx, ky], "left")
        out_df = out_df.drop(kx, ky)
        cand_cols.append(F.coalesce(F.col(kc), F.array().cast(side.schema[kc].dataType)))
    if cand_cols:
        cands = F.concat(*cand_cols) if len(cand_cols) > 1 else cand_cols[0]
        matched = F.when(lat.isNotNull() & lon.isNotNull(), F.filter(cands, lambda f: _contains(f, lat, lon)))
        fence_type = per_cell.schema["_cands"].dataType.elementType
        out_df = out_df.withColumn(out, F.coalesce(matched, F.array().cast(f"array<{fence_type.simpleString()}>")))
        out_df = out_df.drop(*[f"_cands{k}" for k in levels])
    else:
        empty = F.array().cast(
            "array<struct<name:string,kind:string,geometry_type:string,lat:double,lon:double,radius_m:double,"
            "lon_min:double,lon_max:double,lat_min:double,lat_max:double>>"
        )
        out_df = out_df.withColumn(out, empty)
    return out_df


def _matches_by_shuffle(pings: DataFrame, fence_rows: DataFrame, levels: Sequence[int], out: str) -> DataFrame:
    """The match array for a fence catalogue that is large or has crowded cells.

    Matches depend only on a ping's coordinates, so the distinct coordinates
    (narrow rows, combined map-side) probe every level in use through one
    join on ``(level, cx, cy)``; the exact predicate runs on the candidates,
    the matches of each coordinate are collected (at most the fences that
    contain one point), and the pings join them once on ``(lat, lon)``. The
    wide ping rows are shuffled a single time, and a coordinate shared by
    very many pings is a skewed join partition that adaptive execution
    splits.
    """
    lat, lon = F.col("lat"), F.col("lon")
    points = pings.select("lat", "lon").where(lat.isNotNull() & lon.isNotNull()).distinct()
    probes = F.array(*[
        F.struct(F.lit(k).alias("level"), _lon_cell(lon, F.lit(k)).alias("cx"), _lat_cell(lat, F.lit(k)).alias("cy"))
        for k in levels
    ])
    cells = points.select("lat", "lon", F.explode(probes).alias("_p")).select(
        "lat", "lon", F.col("_p.level").alias("level"), F.col("_p.cx").alias("cx"), F.col("_p.cy").alias("cy")
    )
    candidates = cells.join(fence_rows, ["level", "cx", "cy"]).select("lat", "lon", F.col("fence").alias("_f"))
    found = candidates.where(_contains(F.col("_f"), lat, lon)).groupBy("lat", "lon").agg(
        F.collect_list("_f").alias(out)
    )
    fence_type = found.schema[out].dataType
    return pings.join(found, ["lat", "lon"], "left").select(
        *pings.columns, F.coalesce(F.col(out), F.array().cast(fence_type)).alias(out)
    )


def fence_pairs(pings: DataFrame, fences: DataFrame, shape: str) -> DataFrame:
    """One row per ping and containing fence of one shape: the ping's user,
    device and timestamp with the fence name and kind."""
    shaped = fences.filter(F.col("geometry_type") == shape)
    matched = with_matching_fences(pings.select("user", "device", "timestamp", "lat", "lon"), shaped)
    return matched.select("user", "device", "timestamp", F.explode("_fences").alias("f")).select(
        "user", "device", "timestamp", F.col("f.name").alias("name"), F.col("f.kind").alias("kind")
    )


# Columns of a ping that the annotated table leaves out.
DEVICE_COLUMNS = ("conn", "ssid", "bssid", "vac", "batt", "bs")


def annotate_pings(pings: DataFrame, fences: DataFrame) -> DataFrame:
    """Every ping, minus the device columns, with the sorted distinct names of
    the points of interest containing it and the smallest containing area,
    region and territory name (null when none)."""
    keep = [c for c in pings.columns if c not in DEVICE_COLUMNS]
    matched = with_matching_fences(pings.select(*keep), fences)

    def names(kind: str) -> Column:
        return F.transform(F.filter(F.col("_fences"), lambda f: f["kind"] == kind), lambda f: f["name"])

    return matched.select(
        *keep,
        F.array_sort(F.array_distinct(names("point-of-interest"))).alias("point_of_interest"),
        F.array_min(names("area")).alias("area"),
        F.array_min(names("region")).alias("region"),
        F.array_min(names("territory")).alias("territory"),
    )


def rectangle_overlaps(fences: DataFrame, id_col: str | None = None) -> DataFrame:
    """Unordered pairs of same-kind rectangles whose interiors overlap.

    Each rectangle is registered on its own grid level and on every coarser
    level that some rectangle is native to. A pair is examined where the coarser of the two is native, and
    kept only in the cell holding the lower-left corner of the intersection,
    so it is reported once without comparing every rectangle with every
    other. Two null kinds count as equal. ``id_col`` names a column that
    tells rows apart (needed when two rows are exact copies); without it, a
    hash of the row's values is used.
    """
    rects = fences.filter(F.col("geometry_type") == "rectangle").filter(
        F.col("lon_min").isNotNull() & F.col("lon_max").isNotNull() & F.col("lat_min").isNotNull()
        & F.col("lat_max").isNotNull() & (F.col("lon_min") < F.col("lon_max")) & (F.col("lat_min") < F.col("lat_max"))
    )
    extent = F.greatest(F.col("lon_max") - F.col("lon_min"), F.col("lat_max") - F.col("lat_min"))
    own = F.least(F.lit(MAX_LEVEL), F.greatest(F.lit(0), F.floor(F.log2(F.lit(360.0) / extent)))).cast("int")
    ided = rects.select(
        "name", "kind", "lon_min", "lon_max", "lat_min", "lat_max", own.alias("own"),
        (F.col(id_col).cast("string") if id_col else
         F.xxhash64("name", "kind", "lon_min", "lon_max", "lat_min", "lat_max").cast("string")).alias("_h"),
    )
    lv = F.col("level")
    # At most MAX_LEVEL + 1 rows, so safe to broadcast.
    native = F.broadcast(ided.select(F.col("own").alias("level")).distinct())
    cells = ided.select("*", F.explode(F.sequence(F.lit(0), F.col("own"))).alias("level")).join(native, "level", "left_semi").select(
        "*",
        F.explode(F.array_distinct(F.flatten(F.transform(
            F.sequence(_lon_cell_raw(F.col("lon_min"), lv), _lon_cell_raw(F.col("lon_max"), lv)),
            lambda x: F.transform(
                F.sequence(_lat_cell(F.col("lat_min"), lv), _lat_cell(F.col("lat_max"), lv)),
                lambda y: F.struct(x.alias("cx"), y.alias("cy")),
            ),
        )))).alias("cell"),
    )
    # A cell of a coarse level may hold most rectangles: they are dealt over
    # several joins, and the few that are native to the level go to each.
    coarse, parts = F.col("level") < COARSE_LEVELS, F.lit(COARSE_PARTS)
    a = cells.filter(F.col("own") == F.col("level")).withColumn("part", F.explode(F.sequence(F.lit(0), F.when(coarse, parts - 1).otherwise(0)))).alias("a")
    b = cells.withColumn("part", F.when(coarse, F.pmod(F.xxhash64("_h"), parts).cast("int")).otherwise(0)).alias("b")
    cond = [
        F.col("a.kind").eqNullSafe(F.col("b.kind")),
        F.col("a.level") == F.col("b.level"),
        F.col("a.cell") == F.col("b.cell"),
        F.col("a.part") == F.col("b.part"),
    ]
    pairs = a.join(b, cond, "inner").filter(
        (F.col("b.own") > F.col("a.own"))
        | ((F.col("b.own") == F.col("a.own")) & (
            (F.col("a._h") < F.col("b._h"))
            | ((F.col("a._h") == F.col("b._h")) & (F.col("a.name") < F.col("b.name")))
        ))
    ).filter(
        (F.col("a.lon_min") < F.col("b.lon_max")) & (F.col("b.lon_min") < F.col("a.lon_max"))
        & (F.col("a.lat_min") < F.col("b.lat_max")) & (F.col("b.lat_min") < F.col("a.lat_max"))
    )
    corner_x = _lon_cell_raw(F.greatest(F.col("a.lon_min"), F.col("b.lon_min")), F.col("a.level"))
    corner_y = _lat_cell(F.greatest(F.col("a.lat_min"), F.col("b.lat_min")), F.col("a.level"))
    return pairs.filter((F.col("a.cell.cx") == corner_x) & (F.col("a.cell.cy") == corner_y)).select(
        F.col("a.kind").alias("kind"),
        F.least(F.col("a.name"), F.col("b.name")).alias("name_a"),
        F.greatest(F.col("a.name"), F.col("b.name")).alias("name_b"),
    )


def _lon_cell_raw(lon: Column, level: Column) -> Column:
    """Longitude cell without wrapping; rectangle bounds are plain numbers."""
    return F.floor((lon + F.lit(180.0)) / _cell_deg(level)).cast("long")
