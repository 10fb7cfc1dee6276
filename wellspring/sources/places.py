"""Geofence catalogue: GeoJSON FeatureCollections, one input row per file.

A ``Point`` feature is a circle of ``radius_m`` metres; a ``Polygon`` must be
an axis-aligned rectangle: one closed ring of five positions with four
distinct corners that use exactly two longitudes and two latitudes after
rounding to nine decimals (corner order is not checked). A feature without a
name, or with any other geometry, is rejected. A bad ``kind`` or radius is
kept for the catalogue checks to report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FENCE_COLUMNS = (
    "name", "kind", "geometry_type", "lat", "lon", "radius_m", "lon_min", "lon_max", "lat_min", "lat_max",
)

# Geofence kinds that the catalogue accepts.
FENCE_KINDS = ("point-of-interest", "area", "region", "territory")

# Name reported for a rejected feature without one.
UNNAMED = "<unnamed>"

_FEATURE_SCHEMA = T.StructType([
    T.StructField("properties", T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("radius_m", T.StringType()),
    ])),
    T.StructField("geometry", T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("coordinates", T.StringType()),
    ])),
])

_POINT = T.ArrayType(T.DoubleType())
_POLYGON = T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType())))


def _rectangle(rings: Column) -> dict[str, Column]:
    """Bounds of a valid rectangle polygon, and a validity flag."""
    ring = rings.getItem(0)
    corners = F.slice(ring, 1, 4)
    lons = F.array_distinct(F.transform(corners, lambda p: F.bround(p.getItem(0), 9)))
    lats = F.array_distinct(F.transform(corners, lambda p: F.bround(p.getItem(1), 9)))
    positions_ok = F.forall(ring, lambda p: (F.size(p) >= 2) & p.getItem(0).isNotNull() & p.getItem(1).isNotNull())
    valid = (
        (F.size(rings) == 1)
        & (F.size(ring) == 5)
        & positions_ok
        & (ring.getItem(0) == ring.getItem(4))
        & (F.size(F.array_distinct(corners)) == 4)
        & (F.size(lons) == 2)
        & (F.size(lats) == 2)
    )
    return {
        "valid": F.coalesce(valid, F.lit(False)),
        "lon_min": F.array_min(lons), "lon_max": F.array_max(lons),
        "lat_min": F.array_min(lats), "lat_max": F.array_max(lats),
    }


def _features() -> Column:
    """The features of a file as JSON texts; null if it has no list of them."""
    return F.from_json("content", "features array<string>", {"allowSingleQuotes": "false"}).getField("features")


def _readable() -> Column:
    """Whether a file is one JSON object whose features, if any, are a list."""
    # Inside a list and inside an object, nothing can follow the object unseen.
    alone = (F.json_array_length(F.concat(F.lit("["), "content", F.lit("]"))) == 1) & F.json_object_keys(
        F.concat(F.lit('{"file":'), "content", F.lit("}"))).isNotNull()
    keys = F.json_object_keys("content")
    return F.coalesce(alone & keys.isNotNull() & (~F.array_contains(keys, "features") | _features().isNotNull()), F.lit(False))


def parse_features(files: DataFrame) -> DataFrame:
    """All features of all readable files with their parsed shape and an
    ``accepted`` flag; ``feature_no`` is the position in the file's features
    array."""
    features = files.where(_readable()).select("path", F.posexplode(_features()).alias("feature_no", "text")).select(
        "path", "feature_no", F.from_json("text", _FEATURE_SCHEMA).alias("f"))
    name = F.col("f.properties.name")
    gtype = F.col("f.geometry.type")
    coords = F.col("f.geometry.coordinates")
    point = F.from_json(coords, _POINT)
    rect = _rectangle(F.from_json(coords, _POLYGON))
    named = name.isNotNull() & (name != "")
    is_circle = (gtype == "Point") & (F.size(point) == 2) & F.forall(point, lambda v: v.isNotNull())
    is_rect = (gtype == "Polygon") & rect["valid"]
    shape = F.when(is_circle, F.lit("circle")).when(is_rect, F.lit("rectangle"))
    null_d = F.lit(None).cast("double")
    circle = F.col("geometry_type") == "circle"
    rectangle = F.col("geometry_type") == "rectangle"
    return features.select(
        "path", "feature_no", name.alias("name"), F.col("f.properties.kind").alias("kind"),
        shape.alias("geometry_type"),
        F.coalesce(named & shape.isNotNull(), F.lit(False)).alias("accepted"),
        point.alias("_point"), F.col("f.properties.radius_m").alias("_radius"),
        *[rect[k].alias(f"_{k}") for k in ("lon_min", "lon_max", "lat_min", "lat_max")],
    ).select(
        "path", "feature_no", "name", "kind", "geometry_type", "accepted",
        F.when(circle, F.col("_point").getItem(1)).otherwise(null_d).alias("lat"),
        F.when(circle, F.col("_point").getItem(0)).otherwise(null_d).alias("lon"),
        F.when(circle, F.col("_radius").try_cast("double")).otherwise(null_d).alias("radius_m"),
        *[F.when(rectangle, F.col(f"_{k}")).otherwise(null_d).alias(k) for k in ("lon_min", "lon_max", "lat_min", "lat_max")],
    )


def points_of_interest(files: DataFrame, with_id: bool = False) -> DataFrame:
    """Accepted fences: one flat row per circle or rectangle. With ``with_id``
    a ``fence_id`` (file path and feature position) tells copies apart."""
    accepted = parse_features(files).filter("accepted")
    if with_id:
        return accepted.select(
            *FENCE_COLUMNS, F.concat_ws("#", F.col("path"), F.col("feature_no").cast("string")).alias("fence_id")
        )
    return accepted.select(*FENCE_COLUMNS)


def unreadable_files(files: DataFrame) -> DataFrame:
    """Paths of files that are not one JSON object, or whose features are no
    list. A file without features is readable and empty."""
    return files.where(~_readable()).select("path")


def rejected_features(files: DataFrame) -> DataFrame:
    """Rejected features with the reason: no ``name`` (reported as
    ``<unnamed>``), or else a ``geometry`` that is neither circle nor rectangle."""
    nameless = F.col("name").isNull() | (F.col("name") == "")
    return parse_features(files).where(~F.col("accepted")).select(
        "path", "feature_no",
        F.when(nameless, F.lit(UNNAMED)).otherwise(F.col("name")).alias("name"),
        F.when(nameless, F.lit("name")).otherwise(F.lit("geometry")).alias("reason"),
    )


def rejected_fences(files: DataFrame) -> DataFrame:
    """Everything that is missing from the catalogue: one row for each
    unreadable file, with the reason ``file``, and for each rejected feature."""
    whole = unreadable_files(files).select(
        "path", F.lit(None).cast("int").alias("feature_no"), F.lit(None).cast("string").alias("name"), F.lit("file").alias("reason"))
    return whole.unionByName(rejected_features(files))
