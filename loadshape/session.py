"""Session helpers: a tuned local session for tests and scripts, the shared work
folder every job writes its stores under, and lineage cutting."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

WORK_SUBDIR = "loadshape"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "loadshape") -> SparkSession:
    """A session with the settings the jobs are written for: AQE on (runtime
    coalescing and skew-join splitting), UTC session time, Arrow transfer for
    the pandas kernels and no web UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    return builder.getOrCreate()


_LOCAL_ROOT: list[str] = []


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this is a path that the driver and all executors share and
    that survives the loss of any executor; without the setting a job fails at
    once. A local session, whose executors are the driver, gets a temporary
    folder instead."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not _LOCAL_ROOT:
        _LOCAL_ROOT.append(tempfile.mkdtemp(prefix="loadshape-"))
    return _LOCAL_ROOT[0]


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared checkpoint folder.

    Each run gets its own folder, so runs never clobber each other and nothing
    has to be deleted to start clean."""
    return f"{checkpoint_root(spark)}/{WORK_SUBDIR}/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` (overwriting) and read it back.

    Cuts the lineage before iterative or multiply-consumed stages, so a lost
    executor costs a re-read of finished files rather than a recompute of the
    whole upstream plan."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``loadshape`` importable in executors' Python workers.

    The NumPy kernels (mixture scoring, EM statistics) run in
    Python workers, which unpickle references to this package. The package
    sources are zipped once per application on the driver and handed to
    ``SparkContext.addPyFile``, which distributes them to every executor."""
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="loadshape-pyfiles-"), "loadshape.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, parent))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
