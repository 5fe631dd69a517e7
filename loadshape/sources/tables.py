"""Named Parquet tables under one data folder.

The jobs read five tables: ``interval_readings`` (the raw export, one row per
line), ``customer_segments`` (stored segment labels), ``mixture_models`` (the
model table), ``model_fits`` (one row per fit with its statistics) and ``stage_lines`` (text lines of stage files saved by earlier
runs)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INTERVAL_READINGS = "interval_readings"
CUSTOMER_SEGMENTS = "customer_segments"
MIXTURE_MODELS = "mixture_models"
MODEL_FITS = "model_fits"
STAGE_LINES = "stage_lines"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))
