"""Datasets kept at one stable place and replaced as a whole.

``<place>/data/<dataset>/<version>`` holds the rows of each version as Parquet, ``<place>/versions`` one
row per dataset and version: dataset, version, n_rows.  The newest version listed there is the current
one.  A run writes its datasets in order of need, each from the versions it has just written, and lists
those that pass their checks in one last write.  Readers therefore see a run's datasets all at once, and
an interrupted run changes nothing.

Nothing is deleted: a reader that began on an older version can finish.  Versions that are not
current may be removed by the storage's own rules.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait
from datetime import UTC, datetime
from graphlib import TopologicalSorter
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSIONS = "dataset string, version string, n_rows long"


class PublishError(ValueError):
    """Datasets failed their checks and keep their previous version; the message names them."""


class Dataset(NamedTuple):
    """A published table: ``make`` gets the published rows of ``needs``, in that order.

    ``make`` and ``check`` raise ValueError if the rows must not be published.  No two rows may have
    the same ``key``.
    """

    name: str
    needs: tuple[str, ...]
    make: Callable[..., DataFrame]
    key: tuple[str, ...] = ()
    check: Callable[[DataFrame], None] = lambda rows: None


def current_versions(spark: SparkSession, place: str) -> DataFrame:
    """The datasets at a place: (dataset, version, n_rows)."""
    try:
        listed = spark.read.schema(VERSIONS).parquet(f"{place}/versions")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        listed = spark.createDataFrame([], VERSIONS)
    newest = F.max_by(F.struct("version", "n_rows"), "version").alias("newest")
    return listed.groupBy("dataset").agg(newest).select("dataset", "newest.version", "newest.n_rows")


def _read(spark: SparkSession, place: str, name: str, version: str) -> DataFrame:
    return spark.read.parquet(f"{place}/data/{name}/{version}")


def read_dataset(spark: SparkSession, place: str, name: str) -> DataFrame:
    """The current rows of a published dataset."""
    found = current_versions(spark, place).where(F.col("dataset") == name).first()
    if found is None:
        raise LookupError(f"no dataset {name!r} is published at {place}")
    return _read(spark, place, name, found["version"])


def _check_key(rows: DataFrame, key: Sequence[str]) -> None:
    twice = rows.groupBy(*key).count().where("count > 1").first() if key else None
    if twice:
        raise ValueError(f"rows repeat the key {twice.asDict()}")


def publish(spark: SparkSession, place: str, datasets: Sequence[Dataset], at_once: int = 4) -> DataFrame:
    """Rebuild datasets in order of need and make them current: (dataset, rows).

    Up to ``at_once`` datasets that do not need each other are built at the same time.
    A need that is not among ``datasets`` is read from the place.  A dataset that fails, and all that
    need it, keep their previous version; the others become current, and PublishError is raised.
    """
    made = {d.name: d for d in datasets}
    version = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{spark.sparkContext.applicationId}"
    done: dict[str, int] = {}
    failed: dict[str, str] = {}

    def build(name: str) -> None:
        dataset = made.get(name)
        if dataset is None:
            return
        lost = [need for need in dataset.needs if need in failed]
        if lost:
            failed[name] = f"needs {', '.join(lost)}"
            return
        try:
            needs = [_read(spark, place, n, version) if n in done else read_dataset(spark, place, n) for n in dataset.needs]
            dataset.make(*needs).write.parquet(f"{place}/data/{name}/{version}")
            rows = _read(spark, place, name, version)
            _check_key(rows, dataset.key)
            dataset.check(rows)
            done[name] = rows.count()
        except ValueError as problem:
            failed[name] = str(problem)

    order = TopologicalSorter({d.name: d.needs for d in datasets})
    order.prepare()
    with ThreadPoolExecutor(at_once) as pool:
        running: dict[Future, str] = {}
        while order.is_active():
            running |= {pool.submit(build, name): name for name in order.get_ready()}
            for built in wait(running, return_when=FIRST_COMPLETED).done:
                built.result()
                order.done(running.pop(built))
    if done:
        listed = spark.createDataFrame([(n, version, rows) for n, rows in done.items()], VERSIONS)
        listed.coalesce(1).write.mode("append").parquet(f"{place}/versions")
    if failed:
        raise PublishError("not published: " + "; ".join(f"{n} ({why})" for n, why in failed.items()))
    return spark.createDataFrame(list(done.items()), "dataset string, rows long")
