"""Model comparison reports over stored entropies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadshape.functions.ordering import global_positions

ENTROPY_GROUP = ["pct", "k1", "cov2"]


def entropy_extremes(entropy: DataFrame) -> DataFrame:
    """Per (pct, k1, cov2): the largest k2 and the lowest entropy, which may
    come from different rows. One aggregate, no join."""
    return entropy.groupBy(*ENTROPY_GROUP).agg(F.max("k2").alias("max_k2"), F.min("entropy").alias("min_entropy"))


def entropy_report(entropy: DataFrame) -> DataFrame:
    """Stored entropies with flags for the group's largest k2 and lowest
    entropy (every tie flagged), the covariance label, the entropy with
    exactly six decimals, and a global position in the order
    (pct, k1, cov2, k2, path, line_no)."""
    g = Window.partitionBy(*ENTROPY_GROUP)
    flagged = entropy.select(
        "path",
        "line_no",
        "pct",
        "k1",
        "cov2",
        "k2",
        F.when(F.col("cov2") == "f", F.lit("Completa")).otherwise(F.lit("Diagonal")).alias("cov_type"),
        F.format_string("%.6f", F.round("entropy", 6)).alias("entropy_text"),
        (F.col("k2") == F.max("k2").over(g)).cast("int").alias("is_max_k"),
        (F.col("entropy") == F.min("entropy").over(g)).cast("int").alias("is_min_entropy"),
    )
    ranked = global_positions(flagged, ["pct", "k1", "cov2", "k2", "path", "line_no"])
    return ranked.select("position", "pct", "k1", "cov_type", "k2", "entropy_text", "is_max_k", "is_min_entropy")
