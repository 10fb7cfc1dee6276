"""Phone location logs: one input row per line of a ``.rec`` file.

A file lives at ``<prefix>/<user>/<device>/<yyyy-MM>.rec``; its month is the
month the lines arrived, which becomes the ``year_month`` partition. A line
is ``<ISO-8601 arrival time> TAB <ignored> TAB <JSON payload>``.

Line rules, in order: strip surrounding white space; skip blank lines; split
on the first two tabs and skip lines with fewer than three fields; skip
payloads that are not a JSON object; skip payloads whose ``_type`` is not
``location``; parse the arrival time (stripped of blanks and NULs) or count
the line as dropped. Only that last failure counts as dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Payload fields by the column made of them, read from each JSON line as raw JSON text.
PAYLOAD_FIELDS = {
    "id": "_id", "timestamp": "tst", "created_at": "created_at", "lat": "lat", "lon": "lon", "alt": "alt", "acc": "acc",
    "vac": "vac", "batt": "batt", "bs": "bs", "conn": "conn", "ssid": "SSID", "bssid": "BSSID", "tid": "tid",
    "source": "source", "m": "m",
}

_CORRUPT = "_corrupt_payload"
_JSON_OPTIONS = {"columnNameOfCorruptRecord": _CORRUPT, "allowSingleQuotes": "false", "mode": "PERMISSIVE"}

# Path shape: anything/<user>/<device>/<yyyy-MM>.rec
PATH_PATTERN = r"^.+/([^/]+)/([^/]+)/(\d{4}-(0[1-9]|1[0-2]))\.rec$"

# The same shape with its three parts in one group.
_PATH_TAIL = r"^.+/([^/]+/[^/]+/\d{4}-(?:0[1-9]|1[0-2]))\.rec$"

# White space removed around a line: the characters Python's str.strip removes.
_SPACE_CHARS = (
    " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Characters removed around the arrival stamp.
_ARRIVAL_TRIM = " \t\r\n\x00"

# Accepted arrival-time shape: ISO-8601 date and time with Z or an offset.
ARRIVAL_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$"

LOCATION_COLUMNS = (
    "id", "user", "device", "year_month", "arrived_at", "timestamp", "created_at", "lat", "lon",
    "alt", "acc", "vac", "batt", "bs", "conn", "ssid", "bssid", "tid", "source", "m",
)

LOCATION_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("user", T.StringType()),
    T.StructField("device", T.StringType()), T.StructField("year_month", T.DateType()),
    T.StructField("arrived_at", T.TimestampType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("created_at", T.TimestampType()), T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()), T.StructField("alt", T.LongType()),
    T.StructField("acc", T.LongType()), T.StructField("vac", T.LongType()),
    T.StructField("batt", T.LongType()), T.StructField("bs", T.LongType()),
    T.StructField("conn", T.StringType()), T.StructField("ssid", T.StringType()),
    T.StructField("bssid", T.StringType()), T.StructField("tid", T.StringType()),
    T.StructField("source", T.StringType()), T.StructField("m", T.LongType()),
])


def path_parts(tail: Column) -> dict[str, Column]:
    """User, device and file month (``yyyy-MM``) of the tail of a log path;
    empty strings when the path does not have that shape."""
    return {name: F.split_part(tail, F.lit("/"), F.lit(n)) for n, name in enumerate(("user", "device", "month"), 1)}


def _arrival_stamp(raw: Column) -> Column:
    """The bare arrival stamp, in the extended form with separators."""
    s = F.btrim(raw, F.lit(_ARRIVAL_TRIM))
    return F.regexp_replace(s, r"^(\d{4})(\d{2})(\d{2})T(\d{2})(\d{2})(\d{2})", "$1-$2-$3T$4:$5:$6")


def _parse_arrival(s: Column) -> Column:
    """Arrival instant, or null when the stamp is not ISO-8601 with Z/offset."""
    # Normalise +HHMM and +HH offsets to +HH:MM, which Spark's parser reads.
    s_norm = F.regexp_replace(F.regexp_replace(s, r"([+-]\d{2})(\d{2})$", "$1:$2"), r"([+-]\d{2})$", "$1:00")
    return F.when(s.rlike(ARRIVAL_PATTERN), F.try_to_timestamp(F.when(s.endswith("Z"), s).otherwise(s_norm)))


def _instant(seconds: Column) -> Column:
    """Epoch seconds as an instant; null where no instant is that far off."""
    return F.timestamp_micros(F.try_multiply(seconds.try_cast("long"), F.lit(1_000_000)))


def _p(name: str) -> Column:
    return F.col(f"_p.{name}")


def classify_lines(lines: DataFrame, columns: Sequence[str] = LOCATION_COLUMNS) -> DataFrame:
    """Every input line with its parse outcome.

    Adds ``status`` (``kept``, ``dropped`` or ``skipped``), the raw arrival
    field and the typed location ``columns``. Lines of files whose path lacks a
    user or device are marked ``skipped``. The whole payload is checked, but
    only the values that ``columns`` need are taken from it.
    """
    wanted = ["_type", *(PAYLOAD_FIELDS[c] for c in columns if c in PAYLOAD_FIELDS), _CORRUPT]
    payload_type = T.ArrayType(T.StructType([T.StructField(f, T.StringType()) for f in wanted]))
    stripped = F.btrim(F.col("line"), F.lit(_SPACE_CHARS))
    # Each step stands in a generator: Catalyst neither merges a later step
    # into it nor pushes filters below it, so every line is split, its payload
    # parsed and each regular expression applied a single time.
    split = lines.select("path", "line", F.inline(F.array(F.struct(
        F.regexp_extract("path", _PATH_TAIL, 1).alias("_tail"), F.split(stripped, "\t", 3).alias("_fields"),
    ))))
    parts = path_parts(F.col("_tail"))
    fields = F.col("_fields")
    three = F.size(fields) == 3
    payload_text = F.when(three, fields.getItem(2))
    # As the only element of a list, an object can have nothing after it.
    payload = F.from_json(F.concat(F.lit("["), payload_text, F.lit("]")), payload_type, _JSON_OPTIONS)
    read = split.select("path", "line", F.inline(F.array(F.struct(
        parts["user"].alias("user"), parts["device"].alias("device"), parts["month"].alias("_month"),
        (fields.getItem(0) == "").alias("_blank"),
        payload.alias("_payload"),
        F.rtrim(payload_text).endswith("}").alias("_closed"),
        F.when(three, fields.getItem(0)).alias("raw_arrival"),
        F.when(three, _arrival_stamp(fields.getItem(0))).alias("_stamp"),
    ))))
    parsed = read.select("path", "line", "user", "device", "_month", "_blank", "_closed", "raw_arrival", F.inline(F.array(F.struct(
        F.when(F.size("_payload") == 1, F.col("_payload").getItem(0)).alias("_p"),
        _parse_arrival(F.col("_stamp")).alias("_arrived"),
    ))))
    is_object = F.col("_p").isNotNull() & F.col(f"_p.{_CORRUPT}").isNull() & F.coalesce(F.col("_closed"), F.lit(False))
    is_location = F.coalesce(is_object & (F.col("_p._type") == "location"), F.lit(False))
    arrived = F.col("_arrived")
    has_shape = (F.col("user") != "") & (F.col("device") != "")
    status = (
        F.when(~has_shape, F.lit("skipped"))
        .when(F.col("_blank"), F.lit("skipped"))
        .when(~is_location, F.lit("skipped"))
        .when(arrived.isNull(), F.lit("dropped"))
        .otherwise(F.lit("kept"))
    )
    typed = {
        "user": F.col("user"),
        "device": F.col("device"),
        "year_month": F.when(has_shape, F.to_date(F.concat(F.col("_month"), F.lit("-01")))),
        "arrived_at": arrived,
    }
    for name in set(columns) & set(PAYLOAD_FIELDS):
        value = _p(PAYLOAD_FIELDS[name])
        kind = LOCATION_SCHEMA[name].dataType
        typed[name] = _instant(value) if kind == T.TimestampType() else value.try_cast(kind)
    return parsed.select(
        "path", "line", "raw_arrival", F.coalesce(status, F.lit("skipped")).alias("status"),
        *[typed[name].alias(name) for name in columns],
    )


def location_records(lines: DataFrame) -> DataFrame:
    """Typed pings, one per kept line; repeated lines stay repeated."""
    return classify_lines(lines).filter(F.col("status") == "kept").select(*LOCATION_COLUMNS)


def ingest_audit(classified: DataFrame) -> DataFrame:
    """Per file with a user and device, plus a total row with a null path:
    all lines, kept lines and lines dropped for an unreadable arrival time."""
    per_file = classified.filter((F.col("user") != "") & (F.col("device") != "")).groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("status") == "kept").alias("kept"),
        F.count_if(F.col("status") == "dropped").alias("dropped"),
    )
    # The total adds up the per-file rows (one per file) instead of taking
    # every line through a second grouping as a rollup would.
    total = per_file.agg(
        F.lit(None).cast("string").alias("path"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("long").alias("lines"),
        F.coalesce(F.sum("kept"), F.lit(0)).cast("long").alias("kept"),
        F.coalesce(F.sum("dropped"), F.lit(0)).cast("long").alias("dropped"),
    )
    return per_file.unionByName(total)


def dropped_arrivals(classified: DataFrame) -> DataFrame:
    """The raw arrival stamps of dropped lines, per file."""
    return classified.filter(F.col("status") == "dropped").select("path", "raw_arrival")
