"""Readers of stage files saved by earlier runs, given as text lines.

The input is a table of ``(path, line_no, line)``; the first folder of
``path`` names the layout. Every reader trims the line (carriage returns
included), skips empty lines, validates the field count and each field, and
keeps ``path`` and ``line_no`` so a row can be traced to its file line.
Malformed lines are skipped, never guessed at. Parsing is built-in
expressions only, so it runs in generated code next to the scan, and the
path-prefix filter is pushed to the Parquet reader."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadshape.functions import text as tx

HOURS = 24


def stage_lines_from_files(spark: SparkSession, root: str, pattern: str = "**/*.csv") -> DataFrame:
    """Text lines of the stage files under ``root`` as ``(path, line_no,
    line)``: ``path`` relative to ``root`` (so its first folder names the
    layout), ``line_no`` from 1. Each file is read whole by one task; stage
    files hold one customer or one model each, so a file stays small."""
    files = spark.read.text(
        root, wholetext=True, recursiveFileLookup=True, pathGlobFilter=pattern.rsplit("/", 1)[-1]
    ).select(F.col("_metadata.file_path").alias("file"), "value")
    base = root.rstrip("/") + "/"
    rel = F.regexp_replace(F.col("file"), r"^.*?" + _escape(base.split("://", 1)[-1]), "")
    lines = F.split(F.regexp_replace("value", r"\n$", ""), "\n", -1)
    return files.select(rel.alias("path"), F.posexplode(lines).alias("pos", "line")).select(
        "path", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line"
    )


def _escape(text: str) -> str:
    return re.escape(text)


def _lines(stage: DataFrame, prefix: str) -> DataFrame:
    """Non-empty trimmed lines of the files under ``prefix`` with their fields."""
    trimmed = stage.filter(F.col("path").startswith(prefix)).select(
        "path", "line_no", tx.strip_ws(F.col("line")).alias("text")
    )
    return trimmed.filter(F.col("text") != "").withColumn("f", tx.split_fields(F.col("text")))


def _field(i: int) -> F.Column:
    return F.get(F.col("f"), i)


def _numbers(first: int, count: int) -> F.Column:
    """``count`` decimal fields from position ``first`` as doubles (null where a
    field is not a number)."""
    return F.transform(F.slice(F.col("f"), first + 1, count), lambda v: tx.parse_double(v))


def _all_present(arr: F.Column) -> F.Column:
    return F.forall(arr, lambda v: v.isNotNull())


def read_stage_hourly(stage: DataFrame) -> DataFrame:
    """``hourly/`` files: customer, year, month, day, hour, kWh."""
    df = _lines(stage, "hourly/")
    day = tx.date_from_parts(tx.parse_int(_field(1)), tx.parse_int(_field(2)), tx.parse_int(_field(3)))
    hour = tx.parse_int(_field(4))
    kwh = tx.parse_double(_field(5))
    out = df.select("path", "line_no", _field(0).alias("customer_id"), day.alias("day"), hour.alias("hour"), kwh.alias("kwh"), F.size("f").alias("_n"))
    return out.filter(
        (F.col("_n") == 6) & F.col("day").isNotNull() & F.col("hour").between(0, 23) & F.col("kwh").isNotNull()
    ).drop("_n")


def read_stage_profiles(stage: DataFrame) -> DataFrame:
    """``profiles/`` files: customer, year, month, day, ISO weekday, 24 kWh. The
    weekday is kept as written."""
    df = _lines(stage, "profiles/")
    day = tx.date_from_parts(tx.parse_int(_field(1)), tx.parse_int(_field(2)), tx.parse_int(_field(3)))
    dow = tx.parse_int(_field(4))
    out = df.select(
        "path",
        "line_no",
        _field(0).alias("customer_id"),
        day.alias("day"),
        dow.alias("dow"),
        _numbers(5, HOURS).alias("profile"),
        F.size("f").alias("_n"),
    )
    return out.filter(
        (F.col("_n") == 5 + HOURS) & F.col("day").isNotNull() & F.col("dow").between(1, 7) & _all_present(F.col("profile"))
    ).drop("_n")


LABEL_FILE = r"^labels/(?:.*/)?([^/-]+)-([0-9]{4})\.csv$"


def read_stage_labels(stage: DataFrame) -> DataFrame:
    """``labels/.../<cov1>-<k1>.csv`` files: customer, 0-based day type. The model
    comes from the file name; a repeated line is another labelled day."""
    df = _lines(stage, "labels/")
    cov1 = F.regexp_extract("path", LABEL_FILE, 1)
    k1 = F.when(F.col("path").rlike(LABEL_FILE), F.regexp_extract("path", LABEL_FILE, 2).cast("int"))
    cluster = tx.parse_int(_field(1))
    out = df.select(
        "path", "line_no", cov1.alias("cov1"), k1.alias("k1"), _field(0).alias("customer_id"), cluster.alias("cluster"), F.size("f").alias("_n")
    )
    return out.filter(
        (F.col("_n") == 2) & F.col("k1").isNotNull() & F.col("cluster").isNotNull() & (F.col("cluster") < F.col("k1"))
    ).drop("_n")


SHARE_FILE = r"^shares/(?:.*/)?([^/-]+)-([0-9]{4})-([0-9]{3})\.csv$"


def read_share_vectors(stage: DataFrame) -> DataFrame:
    """``shares/.../<cov1>-<k1>-<pct>.csv`` files: customer id, then numbers
    separated by commas, optionally inside brackets, of any width. A line cut
    short keeps the numbers it has; a line with a non-numeric element or no
    number is skipped."""
    df = _lines(stage, "shares/").filter(F.col("path").rlike(SHARE_FILE))
    comma = F.instr("text", ",")
    rest = F.trim(F.substring("text", comma + 1, 1 << 30))
    rest = F.regexp_replace(F.regexp_replace(rest, r"^\[", ""), r"\]$", "")
    items = F.transform(tx.split_fields(rest), lambda v: tx.parse_double(tx.strip_ws(v)))
    out = df.select(
        "path",
        "line_no",
        F.regexp_extract("path", SHARE_FILE, 1).alias("cov1"),
        F.regexp_extract("path", SHARE_FILE, 2).cast("int").alias("k1"),
        F.regexp_extract("path", SHARE_FILE, 3).cast("int").alias("pct"),
        F.substring_index("text", ",", 1).alias("customer_id"),
        F.when(comma > 0, items).alias("features"),
    )
    return out.filter(F.col("features").isNotNull() & _all_present(F.col("features"))).withColumn(
        "width", F.size("features")
    )


def read_stage_entropy(stage: DataFrame) -> DataFrame:
    """``entropy/`` files: zero-padded pct, k1, covariance type, k2, entropy."""
    df = _lines(stage, "entropy/")
    out = df.select(
        "path",
        "line_no",
        tx.parse_int(_field(0)).alias("pct"),
        tx.parse_int(_field(1)).alias("k1"),
        _field(2).alias("cov2"),
        tx.parse_int(_field(3)).alias("k2"),
        tx.parse_double(_field(4)).alias("entropy"),
        F.size("f").alias("_n"),
    )
    return out.filter(
        (F.col("_n") == 5)
        & F.col("pct").isNotNull()
        & F.col("k1").isNotNull()
        & F.col("cov2").isin("d", "f")
        & F.col("k2").isNotNull()
        & F.col("entropy").isNotNull()
    ).drop("_n")


SERIES_FILE = r"^series/([^/]+)/([0-9]+)/dataset\.csv$"


def read_stage_series(stage: DataFrame) -> DataFrame:
    """``series/<s>/<g>/dataset.csv`` files: year, month, day, ISO weekday and
    24 mean kWh. ``series_id`` is ``<s>/<g>``; ``segment`` is g, 1-based as
    written."""
    df = _lines(stage, "series/").filter(F.col("path").rlike(SERIES_FILE))
    day = tx.date_from_parts(tx.parse_int(_field(0)), tx.parse_int(_field(1)), tx.parse_int(_field(2)))
    out = df.select(
        "path",
        "line_no",
        F.concat_ws("/", F.regexp_extract("path", SERIES_FILE, 1), F.regexp_extract("path", SERIES_FILE, 2)).alias("series_id"),
        tx.parse_int(F.regexp_extract("path", SERIES_FILE, 2)).alias("segment"),
        day.alias("day"),
        tx.parse_int(_field(3)).alias("dow"),
        _numbers(4, HOURS).alias("profile"),
        F.size("f").alias("_n"),
    )
    return out.filter(
        (F.col("_n") == 4 + HOURS)
        & F.col("segment").isNotNull()
        & F.col("day").isNotNull()
        & F.col("dow").between(1, 7)
        & _all_present(F.col("profile"))
    ).drop("_n")
