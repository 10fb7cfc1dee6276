"""Location jobs over a folder of raw tables: typed pings, the ingest audit,
geofence matches, annotated pings and visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellspring.operators import geofence as geo
from wellspring.operators import visits as visit_ops
from wellspring.sources import location as loc
from wellspring.sources import places
from wellspring.sources.tables import read_table, spread_if_coarse


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return spread_if_coarse(read_table(spark, root, "location_log_lines"))


def fences(spark: SparkSession, root: str) -> DataFrame:
    """Accepted geofences (circles and rectangles) from the GeoJSON files."""
    return places.points_of_interest(read_table(spark, root, "place_files"))


def fences_with_id(spark: SparkSession, root: str) -> DataFrame:
    """Accepted geofences with a ``fence_id`` (file and feature position) that tells copies apart."""
    return places.points_of_interest(read_table(spark, root, "place_files"), with_id=True)


def rejected_fences(spark: SparkSession, root: str) -> DataFrame:
    """Unreadable geofence files and rejected features, with the reason."""
    return places.rejected_fences(read_table(spark, root, "place_files"))


def location_dropped_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """The arrival stamps, as written, of log lines dropped because of them."""
    return loc.dropped_arrivals(loc.classify_lines(_lines(spark, root))).withColumnRenamed("raw_arrival", "arrived_at_raw")


def location_records(spark: SparkSession, root: str) -> DataFrame:
    """Typed pings, one per kept log line."""
    return loc.location_records(_lines(spark, root))


def geofence_circle_join(spark: SparkSession, root: str) -> DataFrame:
    """Every ping paired with each circular geofence containing it."""
    return geo.fence_pairs(location_records(spark, root), fences(spark, root), "circle")


def geofence_rectangle_join(spark: SparkSession, root: str) -> DataFrame:
    """Every ping paired with each rectangular geofence containing it, bounds included."""
    return geo.fence_pairs(location_records(spark, root), fences(spark, root), "rectangle")


def location_records_with_poi(spark: SparkSession, root: str) -> DataFrame:
    """Every ping with its points of interest and its area, region and territory."""
    return geo.annotate_pings(location_records(spark, root), fences(spark, root))


def poi_visit_spans(spark: SparkSession, root: str) -> DataFrame:
    """Visits per device and point of interest over all months of pings."""
    return visit_ops.poi_visit_spans(location_records_with_poi(spark, root))


def check_visit_order(spark: SparkSession, root: str) -> DataFrame:
    """One row: visits, visits ending before they start, and whether the check passes."""
    return visit_ops.visit_order_check(poi_visit_spans(spark, root))


def daily_place_time(spark: SparkSession, root: str) -> DataFrame:
    """Per device, day and point of interest: visits and seconds spent inside."""
    return visit_ops.daily_place_time(poi_visit_spans(spark, root))


def location_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Per device and day: pings, the longest gap between pings and the gaps
    long enough to end a visit."""
    return visit_ops.ping_gap_report(location_records(spark, root))


# Reference SQL (DuckDB) for the line rules, over the raw log lines.

_CLASSIFIED_LINES_CTE = r"""
WITH shaped AS (
  SELECT path, line,
         regexp_extract(path, '^.+/([^/]+)/([^/]+)/(\d{4}-(0[1-9]|1[0-2]))\.rec$', 1) AS "user",
         regexp_extract(path, '^.+/([^/]+)/([^/]+)/(\d{4}-(0[1-9]|1[0-2]))\.rec$', 2) AS device,
         regexp_extract(path, '^.+/([^/]+)/([^/]+)/(\d{4}-(0[1-9]|1[0-2]))\.rec$', 3) AS ym,
         trim(line, chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) || chr(28) || chr(29) || chr(30)
                    || chr(31) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195)
                    || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202)
                    || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS s
  FROM location_log_lines),
split AS (
  SELECT *, strpos(s, chr(9)) AS t1 FROM shaped),
fields AS (
  SELECT *, CASE WHEN t1 > 0 THEN t1 + strpos(substr(s, t1 + 1), chr(9)) END AS t2 FROM split),
parts AS (
  SELECT path, line, "user", device, ym,
         CASE WHEN t1 > 0 AND t2 > t1 THEN substr(s, 1, t1 - 1) END AS raw_arrival,
         CASE WHEN t1 > 0 AND t2 > t1 THEN substr(s, t2 + 1) END AS payload
  FROM fields WHERE "user" <> '' AND device <> ''),
valid AS (
  SELECT path, line, "user", device, ym, raw_arrival,
         CASE WHEN payload IS NOT NULL AND json_valid(payload) THEN payload END AS payload
  FROM parts),
objects AS (
  SELECT path, line, "user", device, ym, raw_arrival,
         CASE WHEN json_type(payload) = 'OBJECT' AND ends_with(rtrim(payload), '}') THEN payload END AS payload
  FROM valid),
judged AS (
  SELECT *, trim(raw_arrival, ' ' || chr(9) || chr(13) || chr(10) || chr(0)) AS a,
         json_extract_string(payload, '$._type') = 'location' AS is_location
  FROM objects),
classified AS (
  SELECT *, CASE WHEN NOT coalesce(is_location, false) THEN 'skipped'
                 WHEN regexp_matches(a, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$')
                      AND TRY_CAST(a AS TIMESTAMPTZ) IS NOT NULL THEN 'kept'
                 ELSE 'dropped' END AS status
  FROM judged)
"""

LOCATION_RECORDS_SQL = _CLASSIFIED_LINES_CTE + r"""
SELECT json_extract_string(payload, '$._id') AS id, "user", device, CAST(ym || '-01' AS DATE) AS year_month,
       CAST(TRY_CAST(a AS TIMESTAMPTZ) AS TIMESTAMP) AS arrived_at,
       make_timestamp(TRY_CAST(json_extract(payload, '$.tst') AS BIGINT) * 1000000) AS "timestamp",
       make_timestamp(TRY_CAST(json_extract(payload, '$.created_at') AS BIGINT) * 1000000) AS created_at,
       TRY_CAST(json_extract(payload, '$.lat') AS DOUBLE) AS lat, TRY_CAST(json_extract(payload, '$.lon') AS DOUBLE) AS lon,
       TRY_CAST(json_extract(payload, '$.alt') AS BIGINT) AS alt, TRY_CAST(json_extract(payload, '$.acc') AS BIGINT) AS acc,
       TRY_CAST(json_extract(payload, '$.vac') AS BIGINT) AS vac, TRY_CAST(json_extract(payload, '$.batt') AS BIGINT) AS batt,
       TRY_CAST(json_extract(payload, '$.bs') AS BIGINT) AS bs, json_extract_string(payload, '$.conn') AS conn,
       json_extract_string(payload, '$.SSID') AS ssid, json_extract_string(payload, '$.BSSID') AS bssid,
       json_extract_string(payload, '$.tid') AS tid, json_extract_string(payload, '$.source') AS source,
       TRY_CAST(json_extract(payload, '$.m') AS BIGINT) AS m
FROM classified WHERE status = 'kept'
"""

LOCATION_INGEST_AUDIT_SQL = _CLASSIFIED_LINES_CTE + """
SELECT path, count(*) AS lines, count(*) FILTER (WHERE status = 'kept') AS kept,
       count(*) FILTER (WHERE status = 'dropped') AS dropped
FROM classified GROUP BY GROUPING SETS ((path), ())
"""

LOCATION_DROPPED_ARRIVALS_SQL = _CLASSIFIED_LINES_CTE + " SELECT path, raw_arrival AS arrived_at_raw FROM classified WHERE status = 'dropped'"

LOCATION_GAP_REPORT_SQL = "WITH recs AS (" + LOCATION_RECORDS_SQL + r"""),
times AS (
  SELECT "user", device, "timestamp", count(*) AS n FROM recs WHERE "timestamp" IS NOT NULL GROUP BY ALL),
linked AS (
  SELECT *, lag("timestamp") OVER (PARTITION BY "user", device ORDER BY "timestamp") AS prev,
         epoch_us("timestamp") - epoch_us(lag("timestamp") OVER (PARTITION BY "user", device ORDER BY "timestamp")) AS gap
  FROM times),
ranked AS (
  SELECT *, CAST("timestamp" AS DATE) AS date,
         row_number() OVER (PARTITION BY "user", device, CAST("timestamp" AS DATE)
                            ORDER BY gap DESC NULLS LAST, prev ASC) AS rk
  FROM linked)
SELECT "user", device, date, sum(n) AS pings,
       CAST(floor(max(gap) / 60000000) AS BIGINT) AS longest_gap_minutes,
       max(CASE WHEN rk = 1 THEN prev END) AS longest_gap_start,
       count(*) FILTER (WHERE gap > 30 * 60000000) AS long_gaps
FROM ranked GROUP BY "user", device, date
"""

# Reference SQL (DuckDB) for the geofence catalogue, the joins, annotated
# pings and visits. Fence parsing follows the same feature rules as
# ``sources.places``; joins are plain predicates over every ping and fence.

FENCES_CTE = r"""
fence_files AS (SELECT path, content FROM place_files WHERE json_valid(content)),
fence_idx AS (
  SELECT path, content,
         unnest(range(CAST(coalesce(json_array_length(content, '$.features'), 0) AS BIGINT))) AS feature_no
  FROM fence_files),
fence_feats AS (
  SELECT path, feature_no, json_extract(content, '$.features[' || feature_no || ']') AS f FROM fence_idx),
fence_shaped AS (
  SELECT path, feature_no,
         json_extract_string(f, '$.properties.name') AS name,
         json_extract_string(f, '$.properties.kind') AS kind,
         json_extract_string(f, '$.properties.radius_m') AS radius_text,
         json_extract_string(f, '$.geometry.type') AS gtype,
         TRY_CAST(json_extract(f, '$.geometry.coordinates') AS DOUBLE[]) AS pt,
         TRY_CAST(json_extract(f, '$.geometry.coordinates') AS DOUBLE[][][]) AS rings
  FROM fence_feats),
fence_rect AS (
  SELECT *, rings[1] AS ring,
         list_distinct(list_transform(rings[1][1:4], lambda p: round_even(p[1], 9))) AS lons,
         list_distinct(list_transform(rings[1][1:4], lambda p: round_even(p[2], 9))) AS lats
  FROM fence_shaped),
fence_judged AS (
  SELECT *,
    coalesce(gtype = 'Point' AND len(pt) = 2 AND pt[1] IS NOT NULL AND pt[2] IS NOT NULL, false) AS is_circle,
    coalesce(gtype = 'Polygon' AND len(rings) = 1 AND len(ring) = 5
             AND list_bool_and(list_transform(ring, lambda p: coalesce(len(p) >= 2 AND p[1] IS NOT NULL AND p[2] IS NOT NULL, false)))
             AND ring[1] = ring[5]
             AND len(list_distinct(list_transform(ring[1:4], lambda p: CAST(p AS VARCHAR)))) = 4
             AND len(lons) = 2 AND len(lats) = 2, false) AS is_rect
  FROM fence_rect),
fences AS (
  SELECT name, kind,
         CASE WHEN is_circle THEN 'circle' ELSE 'rectangle' END AS geometry_type,
         CASE WHEN is_circle THEN pt[2] END AS lat,
         CASE WHEN is_circle THEN pt[1] END AS lon,
         CASE WHEN is_circle THEN TRY_CAST(radius_text AS DOUBLE) END AS radius_m,
         CASE WHEN NOT is_circle THEN list_min(lons) END AS lon_min,
         CASE WHEN NOT is_circle THEN list_max(lons) END AS lon_max,
         CASE WHEN NOT is_circle THEN list_min(lats) END AS lat_min,
         CASE WHEN NOT is_circle THEN list_max(lats) END AS lat_max
  FROM fence_judged WHERE (is_circle OR is_rect) AND name IS NOT NULL AND name <> '')
"""

POINTS_OF_INTEREST_SQL = "WITH " + FENCES_CTE + """
SELECT name, kind, geometry_type, lat, lon, radius_m, lon_min, lon_max, lat_min, lat_max FROM fences
"""

REJECTED_FENCES_SQL = "WITH " + FENCES_CTE + """,
objects AS (SELECT path, content, CASE WHEN json_valid(content) THEN json_type(content) = 'OBJECT' ELSE false END AS is_object FROM place_files)
SELECT path, NULL AS feature_no, NULL AS name, 'file' AS reason FROM objects
WHERE CASE WHEN is_object THEN coalesce(json_type(content, '$.features') <> 'ARRAY', false) ELSE true END
UNION ALL
SELECT path, feature_no, CASE WHEN coalesce(name, '') = '' THEN '<unnamed>' ELSE name END, CASE WHEN coalesce(name, '') = '' THEN 'name' ELSE 'geometry' END
FROM fence_judged WHERE coalesce(name, '') = '' OR NOT (is_circle OR is_rect)
"""

# Great-circle distance in metres from ping p to circle centre f.
_HAVERSINE = """2 * 6371000.0 * asin(sqrt(pow(sin(radians(f.lat - p.lat) / 2), 2)
    + cos(radians(p.lat)) * cos(radians(f.lat)) * pow(sin(radians(f.lon - p.lon) / 2), 2)))"""

_IN_CIRCLE = f"""(f.geometry_type = 'circle' AND f.radius_m IS NOT NULL AND p.lat IS NOT NULL AND p.lon IS NOT NULL
    AND {_HAVERSINE} <= f.radius_m)"""

_IN_RECTANGLE = """(f.geometry_type = 'rectangle' AND f.lat_min <= p.lat AND p.lat <= f.lat_max
    AND f.lon_min <= p.lon AND p.lon <= f.lon_max)"""

_PINGS_AND_FENCES = "WITH pings AS (" + LOCATION_RECORDS_SQL + "),\n" + FENCES_CTE

GEOFENCE_CIRCLE_JOIN_SQL = _PINGS_AND_FENCES + f"""
SELECT p."user", p.device, p."timestamp", f.name, f.kind FROM pings p JOIN fences f ON {_IN_CIRCLE}
"""

GEOFENCE_RECTANGLE_JOIN_SQL = _PINGS_AND_FENCES + f"""
SELECT p."user", p.device, p."timestamp", f.name, f.kind FROM pings p JOIN fences f ON {_IN_RECTANGLE}
"""

LOCATION_RECORDS_WITH_POI_SQL = _PINGS_AND_FENCES + f""",
numbered AS (SELECT *, row_number() OVER () AS rid FROM pings),
matches AS (
  SELECT p.rid, f.name, f.kind FROM numbered p JOIN fences f ON {_IN_CIRCLE} OR {_IN_RECTANGLE}),
per_ping AS (
  SELECT rid,
         list(name) FILTER (WHERE kind = 'point-of-interest') AS pois,
         min(name) FILTER (WHERE kind = 'area') AS area,
         min(name) FILTER (WHERE kind = 'region') AS region,
         min(name) FILTER (WHERE kind = 'territory') AS territory
  FROM matches GROUP BY rid)
SELECT p.id, p."user", p.device, p.year_month, p.arrived_at, p."timestamp", p.created_at, p.lat, p.lon, p.alt, p.acc,
       p.tid, p.source, p.m,
       coalesce(list_sort(list_distinct(m.pois)), CAST([] AS VARCHAR[])) AS point_of_interest,
       m.area, m.region, m.territory
FROM numbered p LEFT JOIN per_ping m USING (rid)
"""

POI_VISIT_SPANS_SQL = "WITH annotated AS (" + LOCATION_RECORDS_WITH_POI_SQL + r"""),
pings AS (
  SELECT DISTINCT "user", device, "timestamp", list_sort(list_distinct(point_of_interest)) AS places
  FROM annotated WHERE "timestamp" IS NOT NULL),
linked AS (
  SELECT *, lag("timestamp") OVER w AS prev_ts, lag(places) OVER w AS prev_places,
         lead("timestamp") OVER w AS next_ts, lead(places) OVER w AS next_places
  FROM pings WINDOW w AS (PARTITION BY "user", device ORDER BY "timestamp", places)),
per_place AS (
  SELECT *, unnest(places) AS place FROM linked),
flagged AS (
  SELECT *, NOT coalesce(list_contains(prev_places, place)
                         AND epoch_us("timestamp") - epoch_us(prev_ts) <= 1800000000, false) AS starts
  FROM per_place),
runs AS (
  SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY "user", device, place ORDER BY "timestamp", places
                                              ROWS UNBOUNDED PRECEDING) AS visit
  FROM flagged)
SELECT "user", device, place AS point_of_interest, min("timestamp") AS start, max("timestamp") AS "end",
       CAST((epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) // 60000000 AS BIGINT) AS duration_minutes
FROM runs GROUP BY "user", device, place, visit
"""

CHECK_VISIT_ORDER_SQL = "WITH visits AS (" + POI_VISIT_SPANS_SQL + """)
SELECT count(*) AS visits, count(*) FILTER (WHERE start > "end") AS violations,
       count(*) FILTER (WHERE start > "end") = 0 AS passed
FROM visits
"""

DAILY_PLACE_TIME_SQL = "WITH visits AS (" + POI_VISIT_SPANS_SQL + """),
days AS (
  SELECT *, unnest(range(CAST(floor(epoch_us(start) / 86400000000) AS BIGINT),
                         CAST(floor(epoch_us("end") / 86400000000) AS BIGINT) + 1)) AS d
  FROM visits)
SELECT "user", device, CAST(DATE '1970-01-01' + CAST(d AS INTEGER) AS DATE) AS date, point_of_interest,
       count(*) AS visits,
       CAST(sum(floor((least(epoch_us("end"), (d + 1) * 86400000000) - greatest(epoch_us(start), d * 86400000000))
                      / 1000000)) AS BIGINT) AS seconds_inside
FROM days GROUP BY ALL
"""

# Typed pings of the file month 2026-02, the month ingest job's default.
LOCATION_MONTH_INGEST_SQL = "SELECT * FROM (" + LOCATION_RECORDS_SQL + ") WHERE year_month = DATE '2026-02-01'"
