"""Jobs reading saved stage files, and their DuckDB reference SQL.

Each reference query is an independent statement of the same parsing rules
over the ``stage_lines`` view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadshape.sources import stage_files as sf
from loadshape.sources.tables import STAGE_LINES, read_table

# Shared SQL pieces: trimmed non-empty lines of one layout split on commas,
# and the tests for unsigned integers and decimal numbers.
_NUM = r"regexp_full_match({x}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')"
_INT = r"(regexp_full_match({x}, '[0-9]+') AND length({x}) <= 9)"


def _lines_sql(prefix: str) -> str:
    return (
        "SELECT path, line_no, string_split(t, ',') AS f FROM ("
        r"SELECT path, line_no, regexp_replace(line, '^[\s\x0b]+|[\s\x0b]+$', '', 'g') AS t FROM stage_lines "
        f"WHERE starts_with(path, '{prefix}')) WHERE t <> ''"
    )


def _num(x: str) -> str:
    return _NUM.format(x=x)


def _int(x: str) -> str:
    return _INT.format(x=x)


def _date(y: str, m: str, d: str) -> str:
    return (
        f"CASE WHEN {_int(y)} AND {_int(m)} AND {_int(d)} THEN "
        f"TRY_CAST(printf('%04d-%02d-%02d', TRY_CAST({y} AS INT), TRY_CAST({m} AS INT), TRY_CAST({d} AS INT)) AS DATE) END"
    )


def _all_numbers(first: int, count: int) -> str:
    return f"list_bool_and([{_num('v')} for v in f[{first}:{first + count - 1}]])"


def _doubles(first: int, count: int) -> str:
    return f"[TRY_CAST(v AS DOUBLE) for v in f[{first}:{first + count - 1}]]"


STAGE_HOURLY_SQL = f"""
SELECT path, line_no, f[1] AS customer_id, {_date('f[2]', 'f[3]', 'f[4]')} AS day,
       TRY_CAST(f[5] AS INT) AS hour, TRY_CAST(f[6] AS DOUBLE) AS kwh
FROM ({_lines_sql('hourly/')})
WHERE len(f) = 6 AND {_date('f[2]', 'f[3]', 'f[4]')} IS NOT NULL AND {_int('f[5]')} AND TRY_CAST(f[5] AS INT) <= 23
  AND {_num('f[6]')}
"""

STAGE_PROFILES_SQL = f"""
SELECT path, line_no, f[1] AS customer_id, {_date('f[2]', 'f[3]', 'f[4]')} AS day,
       TRY_CAST(f[5] AS INT) AS dow, {_doubles(6, 24)} AS profile
FROM ({_lines_sql('profiles/')})
WHERE len(f) = 29 AND {_date('f[2]', 'f[3]', 'f[4]')} IS NOT NULL AND {_int('f[5]')}
  AND TRY_CAST(f[5] AS INT) BETWEEN 1 AND 7 AND {_all_numbers(6, 24)}
"""

_LABEL_FILE = r"^labels/(?:.*/)?([^/-]+)-([0-9]{4})\.csv$"

STAGE_LABELS_SQL = f"""
SELECT path, line_no, cov1, k1, customer_id, cluster FROM (
  SELECT path, line_no, regexp_extract(path, '{_LABEL_FILE}', 1) AS cov1,
         TRY_CAST(regexp_extract(path, '{_LABEL_FILE}', 2) AS INT) AS k1,
         f[1] AS customer_id, CASE WHEN {_int('f[2]')} THEN TRY_CAST(f[2] AS INT) END AS cluster, len(f) AS n
  FROM ({_lines_sql('labels/')}) WHERE regexp_matches(path, '{_LABEL_FILE}'))
WHERE n = 2 AND cluster IS NOT NULL AND cluster < k1
"""

_SHARE_FILE = r"^shares/(?:.*/)?([^/-]+)-([0-9]{4})-([0-9]{3})\.csv$"

SHARE_VECTORS_SQL = rf"""
WITH l AS (
  SELECT path, line_no, regexp_replace(line, '^[\s\x0b]+|[\s\x0b]+$', '', 'g') AS t
  FROM stage_lines WHERE starts_with(path, 'shares/') AND regexp_matches(path, '{_SHARE_FILE}')
), p AS (
  SELECT path, line_no, split_part(t, ',', 1) AS customer_id,
         string_split(regexp_replace(regexp_replace(trim(substr(t, strpos(t, ',') + 1)), '^\[', ''), '\]$', ''), ',') AS items
  FROM l WHERE t <> '' AND strpos(t, ',') > 0
)
SELECT path, line_no, regexp_extract(path, '{_SHARE_FILE}', 1) AS cov1,
       CAST(regexp_extract(path, '{_SHARE_FILE}', 2) AS INT) AS k1,
       CAST(regexp_extract(path, '{_SHARE_FILE}', 3) AS INT) AS pct, customer_id,
       [TRY_CAST(regexp_replace(v, '^[\s\x0b]+|[\s\x0b]+$', '', 'g') AS DOUBLE) for v in items] AS features,
       CAST(len(items) AS INT) AS width
FROM p
WHERE list_bool_and([regexp_full_match(regexp_replace(v, '^[\s\x0b]+|[\s\x0b]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') for v in items])
"""

STAGE_ENTROPY_SQL = f"""
SELECT path, line_no, TRY_CAST(f[1] AS INT) AS pct, TRY_CAST(f[2] AS INT) AS k1, f[3] AS cov2,
       TRY_CAST(f[4] AS INT) AS k2, TRY_CAST(f[5] AS DOUBLE) AS entropy
FROM ({_lines_sql('entropy/')})
WHERE len(f) = 5 AND {_int('f[1]')} AND {_int('f[2]')} AND f[3] IN ('d', 'f') AND {_int('f[4]')} AND {_num('f[5]')}
"""

_SERIES_FILE = r"^series/([^/]+)/([0-9]+)/dataset\.csv$"

STAGE_SERIES_SQL = f"""
SELECT path, line_no,
       regexp_extract(path, '{_SERIES_FILE}', 1) || '/' || regexp_extract(path, '{_SERIES_FILE}', 2) AS series_id,
       TRY_CAST(regexp_extract(path, '{_SERIES_FILE}', 2) AS INT) AS segment,
       {_date('f[1]', 'f[2]', 'f[3]')} AS day, TRY_CAST(f[4] AS INT) AS dow, {_doubles(5, 24)} AS profile
FROM ({_lines_sql('series/')})
WHERE regexp_matches(path, '{_SERIES_FILE}') AND length(regexp_extract(path, '{_SERIES_FILE}', 2)) <= 9
  AND len(f) = 28 AND {_date('f[1]', 'f[2]', 'f[3]')} IS NOT NULL
  AND {_int('f[4]')} AND TRY_CAST(f[4] AS INT) BETWEEN 1 AND 7 AND {_all_numbers(5, 24)}
"""


def stage_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STAGE_LINES)


def read_stage_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved bucketed readings as typed rows."""
    return sf.read_stage_hourly(stage_lines(spark, data_dir))


def read_stage_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved daily profiles as typed rows."""
    return sf.read_stage_profiles(stage_lines(spark, data_dir))


def read_stage_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved day labels with the model taken from the file name."""
    return sf.read_stage_labels(stage_lines(spark, data_dir))


def read_share_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved share vectors of any width."""
    return sf.read_share_vectors(stage_lines(spark, data_dir))


def read_stage_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved model entropy lines as typed rows."""
    return sf.read_stage_entropy(stage_lines(spark, data_dir))


def read_stage_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved segment series with series and segment taken from the path."""
    return sf.read_stage_series(stage_lines(spark, data_dir))
