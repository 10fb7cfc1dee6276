"""Prescription and skip CSV files, given as one row per file line.

Input rows are ``(path, line_no, line)``, with ``line_no`` counted from 1 in
each file. The first line of a file is its header; fields are mapped by
header name, so a file may order its columns freely.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRESCRIPTION_FIELDS = ("start_date", "end_date", "medicine", "dosage_mg")
SKIP_FIELDS = ("date",)

# Parse options: keep blanks inside fields, standard double-quote quoting.
_CSV_OPTIONS = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "quote": '"', "escape": '"'}


def _user_of(path_col, file_name: str):
    return F.regexp_extract(path_col, rf"(?:^|/)u(\d+)/{file_name}$", 1)


def _parse_by_header(lines: DataFrame, file_name: str, fields: Sequence[str]) -> DataFrame:
    """Rows of every ``u<id>/<file_name>`` file as strings named by header.

    The header of each file is read once and joined back on the file path;
    data lines are parsed with Spark's CSV parser so quoting is standard.
    """
    files = lines.select("path", "line_no", "line").withColumn("_user", _user_of(F.col("path"), file_name)).filter(
        F.col("_user") != ""
    )
    # The widest header sets how many fields are parsed.
    widest = files.filter(F.col("line_no") == 1).agg(F.max(F.size(F.split("line", ",")))).first()[0]
    width = max(widest or 0, len(fields))
    csv_schema = ", ".join(f"c{i} string" for i in range(width))
    header = files.filter(F.col("line_no") == 1).select(
        "path", F.from_csv(F.col("line"), csv_schema, _CSV_OPTIONS).alias("_h")
    )
    data = files.filter((F.col("line_no") > 1) & F.col("line").rlike(r"\S")).select(
        "path", "_user", F.from_csv(F.col("line"), csv_schema, _CSV_OPTIONS).alias("_r")
    )
    joined = data.join(header, "path", "inner")
    picked = []
    for name in fields:
        value = F.lit(None).cast("string")
        for i in reversed(range(width)):
            value = F.when(F.trim(F.col(f"_h.c{i}")) == name, F.col(f"_r.c{i}")).otherwise(value)
        picked.append(value.alias(name))
    return joined.select(F.col("_user").cast("long").alias("user_id"), *picked)


def _date(c: str):
    return F.try_to_date(F.trim(F.col(c)), "yyyy-MM-dd")


def prescriptions(lines: DataFrame) -> DataFrame:
    """Typed prescriptions: ``user_id, start_date, end_date, medicine, dosage_mg``.

    An empty end date means the prescription is still running (null). Medicine
    names are kept exactly as written; dosage is parsed as a double.
    """
    raw = _parse_by_header(lines, "prescriptions.csv", PRESCRIPTION_FIELDS)
    return raw.select(
        "user_id",
        _date("start_date").alias("start_date"),
        _date("end_date").alias("end_date"),
        F.col("medicine"),
        F.col("dosage_mg").try_cast("double").alias("dosage_mg"),
    )


def skips(lines: DataFrame) -> DataFrame:
    """Typed skips: ``user_id, date``, one row per data line, repeats kept."""
    raw = _parse_by_header(lines, "skips.csv", SKIP_FIELDS)
    return raw.select("user_id", _date("date").alias("date"))
