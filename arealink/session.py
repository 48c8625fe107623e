"""Session settings and shared-storage locations.

Jobs write their tables and checkpoints under the shared folder that the
cluster names in ``spark.checkpoint.dir``; a run gets its own sub-folder keyed
by the application id, so repeated runs never clobber each other's files.
"""

from __future__ import annotations

import itertools
import os
import tempfile
import zipfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC dates, runtime re-planning, and no UI.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName("arealink")
    for k, v in {**RECOMMENDED_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions), **conf}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; sets the checkpoint dir."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for job outputs")
    base = base.rstrip("/")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base


_RUN_COUNTER = itertools.count(1)


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one named output of this application run.

    Each call gets its own folder, so a table that an earlier, still lazy
    DataFrame reads is never replaced underneath it.
    """
    return f"{shared_root(spark)}/arealink/{spark.sparkContext.applicationId}/{name}-{next(_RUN_COUNTER)}"


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows written once to the run's shared folder and read back.

    Later steps start from those files, also after an executor is lost, and know their size.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Needed by the geometry steps, whose Arrow functions run in Python workers.
    The archive is built from the installed package and added with addPyFile,
    as ``--py-files`` would do; clusters that install the package on their
    executors do not need it.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    shared = (spark.conf.get("spark.checkpoint.dir", None) or "").rstrip("/")
    if shared.startswith("file:"):
        shared = shared[len("file:"):]
    if shared.startswith("/"):
        # A mounted shared folder: keep the archive beside the run's outputs.
        out = f"{shared}/arealink/{app}/pyfiles"
        os.makedirs(out, exist_ok=True)
    else:
        # No mounted shared folder (for example an object store): the archive
        # only has to exist on the driver, which serves it to the executors.
        out = tempfile.mkdtemp(prefix="arealink-pkg-")
    archive = os.path.join(out, "arealink.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for root, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
