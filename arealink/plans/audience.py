"""Where a website's visitors live, and what goes with many or few visits.

All of these start from sessions per view and traffic location (``catchments.location_sessions``) and
from what is known of the people in each location's catchment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arealink.plans.census import RESIDENTS

#: Visit rates or shares that differ by less than this part of the largest one count as equal.
SAME = 1e-9


def area_traffic(sessions: DataFrame, crosswalk: DataFrame, facts: DataFrame) -> DataFrame:
    """Visits of each view from each small area: (view_id, geo_id, sessions, residents, sessions_per_1000).

    A location's sessions are split over the areas of its catchment by the residents whom the catchment
    takes from each.  Areas without residents get none; a location without other areas is left out.
    """
    people = facts.where((F.col("name") == RESIDENTS) & (F.col("value") > 0)).select("geo_id", F.col("value").alias("residents"))
    parts = crosswalk.where("ga_location_id is not null and area_pct > 0").join(people, "geo_id").select(
        "ga_location_id", "geo_id", "residents", (F.col("residents") * F.col("area_pct")).alias("_part"))
    served = parts.groupBy("ga_location_id").agg(F.sum("_part").alias("_served"))
    split = parts.join(served, "ga_location_id").withColumn("_share", F.col("_part") / F.col("_served"))
    out = sessions.join(split, "ga_location_id").groupBy("view_id", "geo_id").agg(
        F.sum(F.col("sessions") * F.col("_share")).alias("sessions"), F.max("residents").alias("residents"))
    return out.withColumn("sessions_per_1000", 1000 * F.col("sessions") / F.col("residents"))


def traffic_potential(sessions: DataFrame, mix: DataFrame, locations: DataFrame) -> DataFrame:
    """Visits of each view at each location beside those its residents' segments lead one to expect.

    ``mix`` is ``segments.catchment_segment_mix``.  A view's visit rate in a segment comes from all its
    locations; an index under 100 marks a place that lags behind people of the same kind elsewhere.
    (view_id, ga_location_id, ga_city, sessions, residents, expected_sessions, index).
    """
    split = sessions.join(mix.where("share is not null"), "ga_location_id")
    rates = split.groupBy("view_id", "cluster").agg(
        F.coalesce(F.try_divide(F.sum(F.col("sessions") * F.col("share")), F.sum("residents")), F.lit(0.0)).alias("_rate"))
    per_place = split.join(rates, ["view_id", "cluster"]).groupBy("view_id", "ga_location_id").agg(
        F.max("sessions").alias("sessions"), F.sum("residents").alias("residents"),
        F.sum(F.col("residents") * F.col("_rate")).alias("expected_sessions"))
    cities = locations.select("ga_location_id", F.col("city").alias("ga_city"))
    return per_place.join(cities, "ga_location_id").select(
        "view_id", "ga_location_id", "ga_city", "sessions", "residents", "expected_sessions",
        (100 * F.try_divide("sessions", F.col("expected_sessions"))).alias("index"))


def traffic_drivers(sessions: DataFrame, residents: DataFrame) -> DataFrame:
    """How each census variable's share of the residents goes with a view's visits per resident.

    ``residents`` is ``catchments.catchment_residents``.  The correlation runs over the catchments the
    view has traffic from, weighted by their residents; it is null with fewer than three catchments, or
    if the visit rate or the share is the same in all.  (view_id, name, catchments, correlation).

    Each view and variable is a group of its own, at most as large as the number of locations.
    """
    people = residents.where((F.col("name") == RESIDENTS) & (F.col("value") > 0)).select("ga_location_id", F.col("value").alias("w"))
    rates = sessions.join(people, "ga_location_id").select("view_id", "ga_location_id", "w", (F.col("sessions") / F.col("w")).alias("x"))
    traits = residents.where(F.col("name") != RESIDENTS).select("ga_location_id", "name", F.col("share").alias("y"))
    # Rows without a share weigh nothing, but their variable keeps its row in the result.
    rows = rates.join(traits, "ga_location_id").withColumns({
        "w": F.when(F.col("y").isNotNull(), F.col("w")), "x": F.when(F.col("y").isNotNull(), F.col("x"))})
    group = Window.partitionBy("view_id", "name")
    # Measured from the weighted means, small differences between catchments keep their digits.
    off = {c: F.col(c) - F.try_divide(F.sum(F.col("w") * F.col(c)).over(group), F.sum("w").over(group)) for c in ("x", "y")}
    sums = rows.select("view_id", "name", "w", "x", "y", off["x"].alias("dx"), off["y"].alias("dy")).groupBy("view_id", "name").agg(
        F.count("y").alias("catchments"),
        *(F.sum(F.col("w") * F.col(a) * F.col(b)).alias(a + b) for a, b in (("dx", "dx"), ("dy", "dy"), ("dx", "dy"))),
        *((F.max(c) - F.min(c) > SAME * F.max(F.abs(c))).alias(f"{c}_varies") for c in ("x", "y")))
    r = F.col("dxdy") / F.sqrt(F.col("dxdx")) / F.sqrt(F.col("dydy"))
    known = (F.col("catchments") >= 3) & F.col("x_varies") & F.col("y_varies")
    return sums.select("view_id", "name", "catchments", F.when(known, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias("correlation"))
