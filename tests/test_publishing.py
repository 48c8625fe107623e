"""Published datasets: what a second run, a failed check and an interrupted run leave behind."""

import pytest
from pyspark.sql import functions as F

from arealink import jobs
from arealink.plans import census as C
from arealink.sources.store import Dataset, PublishError, current_versions, publish, read_dataset
from arealink.sources.tables import read_table


def numbers(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "v long")


def positive(rows):
    if rows.where("v <= 0").count():
        raise ValueError("values must be positive")


def chain(spark, *values, key=()):
    """A dataset, one made from it, and one on its own."""
    return [
        Dataset("sum", ("base",), lambda base: base.agg(F.sum("v").alias("v"))),
        Dataset("base", (), lambda: numbers(spark, *values), key, positive),
        Dataset("other", (), lambda: numbers(spark, len(values))),
    ]


def current(spark, place):
    return {name: sorted(r["v"] for r in read_dataset(spark, place, name).collect()) for name in ("base", "sum", "other")}


def test_a_second_run_replaces(spark, scratch):
    assert {tuple(r) for r in publish(spark, scratch, chain(spark, 1, 2, 3)).collect()} == {("base", 3), ("sum", 1), ("other", 1)}
    publish(spark, scratch, chain(spark, 4, 5))
    assert current(spark, scratch) == {"base": [4, 5], "sum": [9], "other": [2]}
    assert {r["dataset"]: r["n_rows"] for r in current_versions(spark, scratch).collect()} == {"base": 2, "sum": 1, "other": 1}


@pytest.mark.parametrize("values, key, why", [((7, 0), (), "positive"), ((7, 7), ("v",), "repeat the key")])
def test_a_failed_check_keeps_the_old_version_of_all_that_need_it(spark, scratch, values, key, why):
    publish(spark, scratch, chain(spark, 1, 2, 3))
    with pytest.raises(PublishError, match=f"base .*{why}.*sum .needs base"):
        publish(spark, scratch, chain(spark, *values, key=key))
    assert current(spark, scratch) == {"base": [1, 2, 3], "sum": [6], "other": [2]}


def test_an_interrupted_run_changes_nothing(spark, scratch):
    publish(spark, scratch, chain(spark, 1))

    def stop():
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        publish(spark, scratch, [*chain(spark, 5), Dataset("last", ("sum", "other"), lambda *_: stop())])
    assert current(spark, scratch) == {"base": [1], "sum": [1], "other": [1]}


def test_one_dataset_alone_reads_the_published_ones(spark, scratch):
    with pytest.raises(LookupError):
        read_dataset(spark, scratch, "base")
    publish(spark, scratch, chain(spark, 1, 2))
    publish(spark, scratch, [Dataset("other", ("base",), lambda base: base.select((F.col("v") * 10).alias("v")))])
    assert current(spark, scratch) == {"base": [1, 2], "sum": [3], "other": [10, 20]}


def test_all_datasets_agree_with_their_jobs(spark, sf0001, scratch):
    rows = {r["dataset"]: r["rows"] for r in jobs.publish_datasets(spark, sf0001, scratch).collect()}
    assert len(rows) == 16
    places = read_dataset(spark, scratch, "location_dimension").select("ga_location_id", "city", "latitude", "longitude")
    assert sorted(map(str, places.collect())) == sorted(map(str, jobs.location_dimension(spark, sf0001).collect()))
    assert rows["view_report_snapshot"] == read_table(spark, sf0001, "view_catalogue").count()
    facts = C.unpivoted(read_dataset(spark, scratch, "harmonize_census"), ["geo_id"])
    assert sorted(map(tuple, facts.collect())) == sorted(map(tuple, jobs.harmonize_census(spark, sf0001).collect()))
    shares = read_dataset(spark, scratch, "area_crosswalk")
    counts = C.unpivoted(read_dataset(spark, scratch, "apportion_counts"), ["ga_location_id", "ga_city"])
    total = lambda df: {r["name"]: r["v"] for r in df.groupBy("name").agg(F.sum("value").alias("v")).collect()}
    placed = facts.join(shares, "geo_id").select("name", (F.col("value") * F.col("area_pct")).alias("value"))
    assert total(counts) == pytest.approx(total(placed))
