"""Sleep: periods from activity kinds, nightly totals, decoded session blobs,
their stages, score statistics and bedtime regularity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellspring.functions.binary import uint_le, uint_le_at
from wellspring.functions.time import (
    LOCAL_TZ,
    MICROS_PER_MINUTE,
    day_of,
    fold_clock_micros,
    folded_clock,
    is_weekend,
    iso_weekday,
    time_of_day_micros,
    whole_minutes_between,
)
from wellspring.operators.series import (
    DAY_SECONDS,
    day_bucket,
    with_neighbours,
    with_row_index,
    with_running_max_before,
)

# RAW_KIND code of an asleep activity sample.
ASLEEP_KIND = 120

# Sleep stage kind codes and their names.
STAGE_NAMES = {4: "LIGHT", 5: "DEEP", 7: "AWAKE", 8: "REM"}

# Byte layout of a packed sleep session (0-based offsets, little-endian).
SESSION_OFFSET, MIDNIGHT_OFFSET, START_OFFSET, END_OFFSET = 0, 4, 10, 12
SCORE_OFFSET, STAGE_COUNT_OFFSET, FIRST_STAGE_OFFSET, STAGE_WIDTH = 22, 84, 86, 5


def sleep_periods(
    activity: DataFrame,
    keys: Sequence[str] = ("USER_ID", "DEVICE_ID"),
    tz: str = LOCAL_TZ,
    asleep_kind: int = ASLEEP_KIND,
    evening_hour: int = 18,
) -> DataFrame:
    """Runs of the asleep kind as ``[start, end)`` periods, one per run.

    Within each device's samples in time order, a change point is a row whose
    kind differs from the previous row's; the first row and the rows next to a
    null kind never are. A change point of the asleep kind starts a period and
    the next change point ends it; a run with no later change point is left
    out. ``date`` is the local date of ``start`` and ``reporting_date`` moves
    starts strictly after ``evening_hour`` to the next night.

    Exact repeats are removed first (they cannot be change points), combining
    copies map-side. Both neighbour lookups run per device and UTC day
    (``series.with_neighbours``), so a device with a long or dense history is
    spread over many tasks.
    """
    keys = list(keys)
    order = ["TIMESTAMP", "RAW_KIND"]
    samples = activity.select(*keys, *order).distinct()
    kinds = with_neighbours(samples, keys, order, day_bucket("TIMESTAMP"), prev=["RAW_KIND"])
    changes = kinds.where(F.col("RAW_KIND") != F.col("prev_RAW_KIND")).select(*keys, *order)
    periods = with_neighbours(changes, keys, order, day_bucket("TIMESTAMP"), next=["TIMESTAMP"])
    local_day = day_of("TIMESTAMP", tz)
    late = time_of_day_micros("TIMESTAMP", tz) > F.lit(evening_hour * 3_600_000_000)
    return periods.where((F.col("RAW_KIND") == asleep_kind) & F.col("next_TIMESTAMP").isNotNull()).select(
        *keys,
        local_day.alias("date"),
        F.when(late, F.date_add(local_day, 1)).otherwise(local_day).alias("reporting_date"),
        F.col("TIMESTAMP").alias("start"),
        F.col("next_TIMESTAMP").alias("end"),
    )


def daily_sleep_duration(periods: DataFrame, keys: Sequence[str] = ("USER_ID",)) -> DataFrame:
    """Per night: earliest start, latest end and the sum of each period's whole
    minutes (gaps between periods do not count)."""
    keys = list(keys)
    return periods.groupBy(*keys, "reporting_date").agg(
        F.min("start").alias("sleep_start"),
        F.max("end").alias("wake_time"),
        F.sum(whole_minutes_between("start", "end")).cast("long").alias("total_sleep_minutes"),
    )


def weekday_sleep_pattern(nights: DataFrame, weeks: int | None = None, tz: str = LOCAL_TZ) -> DataFrame:
    """Mean bedtime, wake time and minutes asleep per user and ISO weekday.

    ``nights`` is the output of :func:`daily_sleep_duration`. Clock times are
    local minutes after midnight, negative for the evening before. With
    ``weeks``, only the last so many weeks before each user's latest night count.
    """
    if weeks is not None:
        latest = F.max("reporting_date").over(Window.partitionBy("USER_ID"))
        nights = nights.withColumn("_latest", latest).where(F.date_diff("_latest", "reporting_date") < 7 * weeks)
    clock = lambda c: F.avg(fold_clock_micros(c, tz) / MICROS_PER_MINUTE)
    return nights.groupBy("USER_ID", iso_weekday("reporting_date").alias("weekday")).agg(
        F.count(F.lit(1)).alias("nights"),
        clock("sleep_start").alias("mean_bedtime_minutes"),
        clock("wake_time").alias("mean_wake_minutes"),
        F.avg("total_sleep_minutes").alias("mean_sleep_minutes"),
    )


def daily_sleep_schedule(
    periods: DataFrame, keys: Sequence[str] = ("USER_ID", "DEVICE_ID"), tz: str = LOCAL_TZ
) -> DataFrame:
    """Each period's local bedtime and wake time folded onto one overnight axis
    (1899-12-31 evening to 1900-01-01 day), with its night and weekend flag."""
    return periods.select(
        *keys,
        F.date_format("reporting_date", "yyyy-MM-dd").alias("reporting_date"),
        folded_clock("start", tz).alias("start"),
        folded_clock("end", tz).alias("end"),
        is_weekend("reporting_date").alias("is_weekend"),
    )


def _session_fields(blob: Column) -> dict[str, Column]:
    return {
        "midnight": uint_le(blob, MIDNIGHT_OFFSET, 4),
        "start": uint_le(blob, START_OFFSET, 2),
        "end": uint_le(blob, END_OFFSET, 2),
        "score": uint_le(blob, SCORE_OFFSET, 1),
        "stage_count": uint_le(blob, STAGE_COUNT_OFFSET, 1),
    }


def _minute_instant(midnight: Column, minutes: Column) -> Column:
    return F.timestamp_seconds(midnight - F.lit(86_400) + F.lit(60) * minutes)


def _stored_stage_count(blob: Column, announced: Column) -> Column:
    """Stages announced by the header whose five bytes are present in full."""
    room = F.floor((F.length(blob) - F.lit(FIRST_STAGE_OFFSET)) / F.lit(STAGE_WIDTH))
    n = F.least(F.coalesce(announced, F.lit(0)), F.greatest(room, F.lit(0)))
    return n.cast("int")


def _stage_field(blob: Column, i: Column, rel: int, width: int) -> Column:
    return uint_le_at(blob, F.lit(FIRST_STAGE_OFFSET + rel) + i * F.lit(STAGE_WIDTH), width)


def _stage_indexes(n: Column) -> Column:
    # sequence(0, -1) counts down, so a blob without stages gets an empty array.
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))


def _stage_total(blob: Column, n: Column, kinds: Sequence[int] | None = None) -> Column:
    """Sum of stage durations over the stored stages, optionally of some kinds."""

    def step(acc, i):
        dur = _stage_field(blob, i, 2, 2) - _stage_field(blob, i, 0, 2)
        if kinds is not None:
            dur = F.when(_stage_field(blob, i, 4, 1).isin(list(kinds)), dur).otherwise(F.lit(0))
        return acc + dur

    return F.aggregate(_stage_indexes(n), F.lit(0).cast("long"), step)


def _indexed_blobs(blobs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Blob rows with ``index``: their 0-based position per device in
    ``TIMESTAMP`` (epoch ms) order, numbered per device and UTC day."""
    day = F.floor(F.col("TIMESTAMP") / F.lit(DAY_SECONDS * 1000))
    return with_row_index(blobs, list(keys), ["TIMESTAMP", "DATA"], day)


def sleep_sessions(blobs: DataFrame, keys: Sequence[str] = ("DEVICE_ID",), with_index: bool = True) -> DataFrame:
    """Decode session headers; drop sessions with ``start = 0`` or no stages.

    ``index`` numbers each device's blobs from 0 in time order before the
    filter, so it has gaps where garbage was dropped; repeated blobs keep
    their own numbers. Blobs too short to hold a header are garbage too.
    Consumers that do not need ``index`` pass ``with_index=False`` and skip
    the numbering (``index`` is then null).
    """
    f = _session_fields(F.col("DATA"))
    rows = blobs.select("USER_ID", "DEVICE_ID", "TIMESTAMP", "DATA")
    numbered = _indexed_blobs(rows, keys) if with_index else rows.withColumn("index", F.lit(None).cast("long"))
    decoded = numbered.select(
        "USER_ID", "DEVICE_ID", "index",
        F.timestamp_millis("TIMESTAMP").alias("rec"),
        *[v.alias(k) for k, v in f.items()],
    )
    return decoded.filter(
        (F.col("start") != 0) & (F.col("stage_count") != 0) & F.col("midnight").isNotNull()
        & F.col("end").isNotNull() & F.col("score").isNotNull()
    ).select(
        "USER_ID", "DEVICE_ID", "index", "rec", "start", "end", "stage_count", "score",
        _minute_instant(F.col("midnight"), F.col("start")).alias("sstart"),
        _minute_instant(F.col("midnight"), F.col("end")).alias("send"),
        (F.col("end") - F.col("start")).alias("length_minutes"),
    )


def sleep_stages(blobs: DataFrame) -> DataFrame:
    """One row per stage stored in each blob: the header's announced count,
    limited to the stages whose bytes are present."""
    blob = F.col("DATA")
    n = _stored_stage_count(blob, uint_le(blob, STAGE_COUNT_OFFSET, 1))
    exploded = blobs.select(
        "USER_ID", "DEVICE_ID", "DATA",
        F.timestamp_millis("TIMESTAMP").alias("rec"),
        uint_le(blob, MIDNIGHT_OFFSET, 4).alias("_midnight"),
        F.explode(_stage_indexes(n)).alias("stage_no"),
    )
    i = F.col("stage_no")
    start_min = _stage_field(blob, i, 0, 2)
    end_min = _stage_field(blob, i, 2, 2)
    kind = _stage_field(blob, i, 4, 1)
    name = F.lit(None).cast("string")
    for code, label in sorted(STAGE_NAMES.items(), reverse=True):
        name = F.when(kind == code, F.lit(label)).otherwise(name)
    return exploded.select(
        "USER_ID", "DEVICE_ID", "rec", i.cast("int").alias("stage_no"),
        _minute_instant(F.col("_midnight"), start_min).alias("stage_start"),
        (end_min - start_min).alias("duration_minutes"),
        kind.alias("kind"),
        name.alias("kind_name"),
    )


def sleep_stage_totals(blobs: DataFrame) -> DataFrame:
    """Per blob row: number of stored stages and their summed minutes, every
    kind included; 0 without stages. Computed row by row, with no shuffle."""
    blob = F.col("DATA")
    n = _stored_stage_count(blob, uint_le(blob, STAGE_COUNT_OFFSET, 1))
    return blobs.select(
        "USER_ID", "DEVICE_ID",
        F.timestamp_millis("TIMESTAMP").alias("rec"),
        n.alias("stage_rows"),
        _stage_total(blob, n).alias("total_minutes"),
    )


def sleep_session_stage_report(blobs: DataFrame, keys: Sequence[str] = ("DEVICE_ID",)) -> DataFrame:
    """Per decoded session: header length against the stored stages' total and
    the minutes of each stage kind. Stage totals are computed on the blob row
    before the session filter, so no join is needed."""
    keys = list(keys)
    blob = F.col("DATA")
    n = _stored_stage_count(blob, uint_le(blob, STAGE_COUNT_OFFSET, 1))
    with_totals = blobs.select(
        "TIMESTAMP", "DEVICE_ID", "USER_ID", "DATA",
        _stage_total(blob, n).alias("stage_minutes"),
        _stage_total(blob, n, [4]).alias("light_minutes"),
        _stage_total(blob, n, [5]).alias("deep_minutes"),
        _stage_total(blob, n, [8]).alias("rem_minutes"),
        _stage_total(blob, n, [7]).alias("awake_minutes"),
    )
    f = _session_fields(blob)
    decoded = _indexed_blobs(with_totals, keys).select("*", *[v.alias(k) for k, v in f.items()])
    return decoded.filter(
        (F.col("start") != 0) & (F.col("stage_count") != 0) & F.col("midnight").isNotNull()
        & F.col("end").isNotNull() & F.col("score").isNotNull()
    ).select(
        "USER_ID", "DEVICE_ID", "index",
        _minute_instant(F.col("midnight"), F.col("start")).alias("sstart"),
        (F.col("end") - F.col("start")).alias("length_minutes"),
        "score", "stage_minutes", "light_minutes", "deep_minutes", "rem_minutes", "awake_minutes",
    )


def sleep_score_stats(sessions: DataFrame, keys: Sequence[str] = ("USER_ID",), window_rows: int = 7) -> DataFrame:
    """Per day of recording (UTC): mean (1 decimal), max and count of session
    scores, and the moving average of the last ``window_rows`` daily means,
    null until that many rows exist."""
    keys = list(keys)
    daily = sessions.groupBy(*keys, day_of("rec").alias("date")).agg(
        F.bround(F.avg("score"), 1).alias("mean_score"),
        F.max("score").alias("max_score"),
        F.count(F.lit(1)).alias("session_count"),
    )
    w = Window.partitionBy(*keys).orderBy("date").rowsBetween(-(window_rows - 1), 0)
    return daily.select(
        *keys, "date", "mean_score", "max_score", "session_count",
        is_weekend("date").alias("is_weekend"),
        F.when(F.count("mean_score").over(w) == window_rows, F.bround(F.avg("mean_score").over(w), 1))
        .alias("score_7d_ma"),
    )


def sleep_consistency(
    duration: DataFrame,
    score_stats: DataFrame,
    keys: Sequence[str] = ("USER_ID",),
    window_rows: int = 14,
    tz: str = LOCAL_TZ,
) -> DataFrame:
    """Rolling sample standard deviation over ``window_rows`` rows of folded
    bedtime and wake time (minutes) and of the daily mean score, null until the
    window is full; the two sides are joined on user and night."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("date").rowsBetween(-(window_rows - 1), 0)

    def rolling(col: str) -> Column:
        return F.when(F.count(F.lit(1)).over(w) == window_rows, F.stddev_samp(col).over(w))

    def minutes(c: str) -> Column:
        return fold_clock_micros(c, tz) / F.lit(60_000_000.0)

    sleep = duration.select(
        *keys,
        F.col("reporting_date").alias("date"),
        minutes("sleep_start").alias("_bed"),
        minutes("wake_time").alias("_wake"),
    ).select(
        *keys, "date",
        rolling("_bed").alias("sleep_start_stddev_minutes"),
        rolling("_wake").alias("wake_time_stddev_minutes"),
    )
    score = score_stats.select(*keys, "date", rolling("mean_score").alias("score_stddev"))
    return sleep.join(score, [*keys, "date"], "full").select(
        *keys, "date", "sleep_start_stddev_minutes", "wake_time_stddev_minutes", "score_stddev"
    )


def sleep_session_overlaps(sessions: DataFrame, keys: Sequence[str] = ("DEVICE_ID",)) -> DataFrame:
    """Decoded sessions of one device that repeat or overlap earlier ones.

    Sessions are kept unmerged, so a night can be stored twice or cut into
    overlapping pieces. Per distinct ``[sstart, send)`` interval (and user),
    ``copies`` counts its rows and ``covered_until`` is the latest ``send``
    among the device's intervals that start earlier (ties by end). A row is
    reported when the interval is repeated or starts before ``covered_until``;
    ``overlap_minutes`` is the whole minutes it shares with that cover.

    This is a sweep (a running maximum in start order), not a pairwise
    comparison, so its cost is linear in the sessions of a device.
    """
    keys = list(keys)
    intervals = sessions.groupBy(*keys, "USER_ID", "sstart", "send").agg(F.count(F.lit(1)).alias("copies"))
    swept = with_running_max_before(
        intervals, keys, ["sstart", "send", "USER_ID"], day_bucket("sstart"), "send", "covered_until"
    )
    shared_end = F.least(F.col("send"), F.col("covered_until"))
    overlaps = F.coalesce(F.col("covered_until") > F.col("sstart"), F.lit(False))
    return swept.where((F.col("copies") > 1) | overlaps).select(
        "USER_ID", *[k for k in keys if k != "USER_ID"], "sstart", "send", "copies", "covered_until",
        F.when(overlaps, whole_minutes_between("sstart", shared_end)).otherwise(F.lit(0)).cast("long").alias("overlap_minutes"),
    )


# Why a stored session blob is dropped or suspect, in the order reported.
REJECT_REASONS = ("short_header", "zero_start", "no_stages", "truncated_stages", "unknown_stage_kind")


def sleep_session_rejects(blobs: DataFrame, keys: Sequence[str] = ("DEVICE_ID",)) -> DataFrame:
    """Blob rows the session decoder drops, and kept rows with damaged stages.

    One row per blob and reason: ``short_header`` (too few bytes for the
    header fields), ``zero_start``, ``no_stages`` (all three dropped by
    :func:`sleep_sessions`), ``truncated_stages`` (more stages announced than
    stored) and ``unknown_stage_kind`` (a stored stage whose kind is not a
    known code); ``kept`` tells whether the session survives decoding.
    ``index`` is the blob's position as in :func:`sleep_sessions`.
    """
    blob = F.col("DATA")
    f = _session_fields(blob)
    announced = f["stage_count"]
    stored = _stored_stage_count(blob, announced)
    unknown = F.exists(
        _stage_indexes(stored), lambda i: ~_stage_field(blob, i, 4, 1).isin(list(STAGE_NAMES))
    )
    checks = {
        "short_header": F.length(blob) < F.lit(STAGE_COUNT_OFFSET + 1),
        "zero_start": f["start"] == 0,
        "no_stages": announced == 0,
        "truncated_stages": announced > stored,
        "unknown_stage_kind": unknown,
    }
    flagged = F.filter(
        F.array(*[F.when(F.coalesce(checks[r], F.lit(False)), F.lit(r)) for r in REJECT_REASONS]),
        lambda r: r.isNotNull(),
    )
    dropped = F.coalesce(checks["short_header"] | checks["zero_start"] | checks["no_stages"], F.lit(True))
    indexed = _indexed_blobs(blobs.select("USER_ID", "DEVICE_ID", "TIMESTAMP", "DATA"), keys)
    return indexed.select(
        "USER_ID", "DEVICE_ID", "index",
        F.timestamp_millis("TIMESTAMP").alias("rec"),
        F.length(blob).cast("long").alias("length_bytes"),
        (~dropped).alias("kept"),
        F.explode(flagged).alias("reason"),
    )


def _reporting_night(ts: str, tz: str, evening_hour: int) -> Column:
    local_day = day_of(ts, tz)
    late = time_of_day_micros(ts, tz) > F.lit(evening_hour * 3_600_000_000)
    return F.when(late, F.date_add(local_day, 1)).otherwise(local_day)


def sleep_night_coverage(
    periods: DataFrame,
    sessions: DataFrame,
    keys: Sequence[str] = ("USER_ID",),
    tz: str = LOCAL_TZ,
    evening_hour: int = 18,
) -> DataFrame:
    """Per user and night: minutes covered by activity-based sleep periods, by
    decoded sessions, and by both at once.

    Each interval belongs to the night of its start (the periods' reporting
    night; a session's night by the same evening rule). Overlapping or
    repeated intervals of one source count once: start and end events are
    summed per instant, a running count per source follows them through the
    night, and every stretch between two events counts for the sources
    whose count is positive. The window runs per user and night, over at
    most two events per interval.
    """
    keys = list(keys)

    def events(df: DataFrame, start: str, end: str, night: Column, source: str) -> DataFrame:
        spans = df.where(F.col(end) > F.col(start)).select(*keys, night.alias("night"), start, end)
        other = "_ds" if source == "_dp" else "_dp"
        return spans.select(
            *keys, "night",
            F.explode(F.array(
                F.struct(F.col(start).alias("t"), F.lit(1).alias("d")),
                F.struct(F.col(end).alias("t"), F.lit(-1).alias("d")),
            )).alias("_e"),
        ).select(*keys, "night", F.col("_e.t").alias("t"), F.col("_e.d").alias(source), F.lit(0).alias(other))

    p = events(periods, "start", "end", F.col("reporting_date"), "_dp")
    s = events(sessions, "sstart", "send", _reporting_night("sstart", tz, evening_hour), "_ds")
    per_instant = p.unionByName(s).groupBy(*keys, "night", "t").agg(F.sum("_dp").alias("_dp"), F.sum("_ds").alias("_ds"))
    w = Window.partitionBy(*keys, "night").orderBy("t")
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    swept = per_instant.select(
        *keys, "night",
        F.sum("_dp").over(running).alias("_p"),
        F.sum("_ds").over(running).alias("_s"),
        (F.unix_micros(F.lead("t").over(w)) - F.unix_micros("t")).alias("_us"),
    )
    micros_per_minute = F.lit(60_000_000.0)

    def minutes(cond: Column) -> Column:
        return (F.coalesce(F.sum(F.when(cond, F.col("_us"))), F.lit(0)) / micros_per_minute)

    return swept.groupBy(*keys, "night").agg(
        minutes(F.col("_p") > 0).alias("period_minutes"),
        minutes(F.col("_s") > 0).alias("session_minutes"),
        minutes((F.col("_p") > 0) & (F.col("_s") > 0)).alias("both_minutes"),
    )
