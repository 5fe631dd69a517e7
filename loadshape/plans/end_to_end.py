"""End-to-end jobs chaining ingestion, profiles, day labels and signatures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadshape.operators import mixture as mx
from loadshape.operators import signatures as sg
from loadshape.plans.mixtures import LEVEL1_KEY, LEVEL2_KEY, _level1, _level2, label_profiles
from loadshape.plans.profiles import materialized_profiles
from loadshape.plans.signatures import write_signatures
from loadshape.session import materialize, new_work_dir
from loadshape.sources import sinks


def readings_to_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw readings and stored day-type models to every customer's
    significant day types and shares at all levels. Day labels are written
    per model key, signatures per model key and level."""
    work = new_work_dir(spark, "readings_to_signatures")
    profiles = materialized_profiles(spark, data_dir, "readings_to_signatures")
    models = _level1(spark, data_dir)
    labels = label_profiles(profiles, models)
    sinks.write_partitioned(labels, f"{work}/day_labels", LEVEL1_KEY)
    stored = sinks.read_partitioned(spark, f"{work}/day_labels", "customer_id string, day date, cluster int, cov1 string, k1 int")
    return write_signatures(stored, work)


FAMILY = [*LEVEL1_KEY, "pct"]


def needed_day_types(day_types: DataFrame, segment_models: DataFrame) -> DataFrame:
    """The day-type models that segment models build on."""
    return day_types.join(segment_models.select(*LEVEL1_KEY).distinct(), LEVEL1_KEY, "left_semi")


def needed_features(labels: DataFrame, segment_models: DataFrame) -> DataFrame:
    """Share vectors of labelled customers, for the day types and significance levels of the segment models."""
    signatures = sg.customer_signatures(labels)
    return sg.segment_features(signatures.join(segment_models.select(*FAMILY).distinct(), FAMILY, "left_semi"))


def likeliest_segments(features: DataFrame, segment_models: DataFrame) -> DataFrame:
    """The segment with the highest probability, and that probability, for every customer and model."""
    scored = mx.score_in_chunks(
        features,
        segment_models,
        LEVEL2_KEY,
        "cov2",
        lambda rows, ms: mx.score_rows(rows, ms, ["customer_id"], "features", LEVEL2_KEY, match={c: c for c in FAMILY}, emit="posterior"),
    )
    highest = F.array_max("posterior")
    return scored.select(
        *LEVEL2_KEY, "customer_id", (F.array_position("posterior", highest) - 1).cast("int").alias("segment"), highest.alias("posterior")
    )


def place_customers_in_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's segment, and its probability, under every stored segment model.

    Nothing is fitted: stored day-type models label the profiles, and only those
    models and significance levels are worked out that a segment model builds on.
    Segment labels are written per model key."""
    work = new_work_dir(spark, "customer_places")
    models = _level2(spark, data_dir)
    profiles = materialized_profiles(spark, data_dir, "customer_places")
    labels = label_profiles(profiles, needed_day_types(_level1(spark, data_dir), models))
    features = materialize(needed_features(labels, models), f"{work}/features")
    sinks.write_partitioned(likeliest_segments(features, models), f"{work}/segments", LEVEL2_KEY)
    schema = "customer_id string, segment int, posterior double, cov1 string, k1 int, pct int, cov2 string, k2 int"
    return sinks.read_partitioned(spark, f"{work}/segments", schema).select(*LEVEL2_KEY, "customer_id", "segment", "posterior")
