"""Join verdicts on documents back to the documents themselves.

Verdicts are small rows without texts. A document row is named by ``doc_id``
and a hash of its text, so rows that share an id but not a text stay apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEXT_KEY = "_text_key"


def keyed(documents: DataFrame) -> DataFrame:
    """``documents`` with the hash of the text, null counting as empty."""
    return documents.withColumn(TEXT_KEY, F.xxhash64(F.coalesce("text", F.lit(""))))


def chosen_rows(documents: DataFrame, chosen: DataFrame) -> DataFrame:
    """The document rows that ``chosen`` (``doc_id``, text key) names, one row for each.

    ``chosen`` also has ``copies``, the number of document rows under that key;
    only rows of repeated keys are compared with each other. A row comes whole in the column
    ``_row``, so its column names cannot clash; further columns of ``chosen`` follow."""
    whole = documents.select(F.struct("*").alias("_row"))
    rows = whole.select("_row", F.col("_row.doc_id").alias("_row_id"), F.xxhash64(F.coalesce("_row.text", F.lit(""))).alias("_row_key"))
    named = chosen.withColumnsRenamed({"doc_id": "_id", TEXT_KEY: "_key", "copies": "_copies"})
    found = rows.join(named, F.col("_row_id").eqNullSafe(F.col("_id")) & (F.col("_row_key") == F.col("_key")))
    columns = ["_row", *(c for c in named.columns if c not in ("_id", "_key", "_copies"))]
    once = found.where("_copies = 1").select(columns)
    return once.unionByName(found.where("_copies > 1").dropDuplicates(["_id", "_key"]).select(columns))


def one_row_each(documents: DataFrame, chosen: DataFrame) -> DataFrame:
    """``chosen_rows`` as plain document rows, followed by any further columns of ``chosen``."""
    rows = chosen_rows(documents, chosen)
    return rows.select("_row.*", *rows.columns[1:])
