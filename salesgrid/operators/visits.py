"""Field-visit analytics over the handheld visit log.

Resent copies of a visit carry the same visit id and collapse to one row
(a grouped first-value, combined map-side).  Per booker-day measures group by
booker and day, a naturally small group; the only ordered window runs within
one booker's day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesgrid.functions import coordinate, haversine_m

BOOKER_DAY = ("order_booker_id", "date")


def unique_visits(visit_log: DataFrame) -> DataFrame:
    """One row per visit id, with its day and clock time in seconds."""
    v = visit_log.dropDuplicates(["visit_id"])
    return v.withColumns({"date": F.to_date("visited_at"), "clock_s": seconds_of_day("visited_at")})


def seconds_of_day(ts: Column | str) -> Column:
    """Seconds since midnight, fractions included."""
    t = F.col(ts) if isinstance(ts, str) else ts
    midnight = F.to_date(t).cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", midnight, t.cast("timestamp_ntz")).cast("double") / F.lit(1e6)


def market_time(visits: DataFrame) -> DataFrame:
    """First and last visit, the span between them in minutes and the median
    clock time per booker and day."""
    out = visits.groupBy(*BOOKER_DAY).agg(
        F.count("*").alias("visits"),
        F.min("visited_at").alias("first_visit"),
        F.max("visited_at").alias("last_visit"),
        F.median("clock_s").alias("median_seconds"),
    )
    span = F.timestamp_diff("MICROSECOND", F.col("first_visit"), F.col("last_visit")).cast("double") / F.lit(6e7)
    return out.withColumn("span_minutes", span)


def idle_time(visits: DataFrame, allowance_s: float = 1800) -> DataFrame:
    """Idle minutes per booker and day: the part of each gap between
    consecutive visits beyond ``allowance_s`` seconds."""
    w = Window.partitionBy(*BOOKER_DAY).orderBy("visited_at")
    gap = F.timestamp_diff("MICROSECOND", F.lag("visited_at").over(w), F.col("visited_at")).cast("double") / F.lit(1e6)
    excess = F.greatest(F.lit(0.0), gap - F.lit(float(allowance_s)))
    return (
        visits.withColumn("_excess", excess)
        .groupBy(*BOOKER_DAY)
        .agg((F.coalesce(F.sum("_excess"), F.lit(0.0)) / F.lit(60.0)).alias("idle_minutes"))
    )


def with_distance(visits: DataFrame, outlets: DataFrame) -> DataFrame:
    """Each visit with the haversine distance in metres to its outlet's
    stored location; NULL when either point is invalid or the outlet unknown."""
    loc = outlets.select(
        "customer_id",
        coordinate("latitude", 90.0).alias("_olat"),
        coordinate("longitude", 180.0).alias("_olon"),
    )
    return (
        visits.join(loc, "customer_id", "left")
        .withColumn(
            "distance_m",
            haversine_m(
                coordinate("latitude", 90.0), coordinate("longitude", 180.0), F.col("_olat"), F.col("_olon")
            ),
        )
        .drop("_olat", "_olon")
    )


def compliance_flags(visits_with_distance: DataFrame, max_m: float = 100, hours: tuple[int, int] = (9, 18)) -> DataFrame:
    """Per booker and day: whether any visit was too far from its outlet
    (a NULL distance never breaches) or outside working hours, and how many
    visits kept both rules."""
    far = F.coalesce(F.col("distance_m") > F.lit(float(max_m)), F.lit(False))
    clock = F.col("clock_s")
    off_hours = (clock < F.lit(hours[0] * 3600.0)) | (clock >= F.lit(hours[1] * 3600.0))
    out = visits_with_distance.withColumns({"_far": far, "_off": off_hours}).groupBy(*BOOKER_DAY).agg(
        F.count("*").alias("visits"),
        F.count_if(~F.col("_far") & ~F.col("_off")).alias("compliant_visits"),
        F.bool_or("_far").alias("distance_breach"),
        F.bool_or("_off").alias("time_breach"),
    )
    return out.withColumn("flagged", F.col("distance_breach") | F.col("time_breach"))


def approx_visit_time_quantiles(visits: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """10th, 50th and 90th percentile clock times per booker and month from
    a mergeable quantile sketch (rank error about 1/accuracy of the count),
    with the exact visit count."""
    q = F.percentile_approx("clock_s", [0.1, 0.5, 0.9], accuracy)
    out = visits.groupBy("order_booker_id", F.year("visited_at").alias("year"), F.month("visited_at").alias("month")).agg(
        F.count("*").alias("visits"), q.alias("_q")
    )
    return out.select(
        "order_booker_id",
        "year",
        "month",
        "visits",
        F.col("_q")[0].alias("p10_s"),
        F.col("_q")[1].alias("p50_s"),
        F.col("_q")[2].alias("p90_s"),
    )


def booker_day_travel(visits: DataFrame) -> DataFrame:
    """Per booker and day: metres travelled between consecutive visits (in
    visit order; a hop with an invalid point on either end counts nothing),
    the number of visits and the share made at planned outlets (visits that
    carry a route id)."""
    w = Window.partitionBy(*BOOKER_DAY).orderBy("visited_at", "visit_id")
    lat, lon = coordinate("latitude", 90.0), coordinate("longitude", 180.0)
    pts = visits.withColumns({"_lat": lat, "_lon": lon})
    hop = haversine_m(F.lag("_lat").over(w), F.lag("_lon").over(w), F.col("_lat"), F.col("_lon"))
    return (
        pts.withColumn("_hop", hop)
        .groupBy(*BOOKER_DAY)
        .agg(
            F.coalesce(F.sum("_hop"), F.lit(0.0)).alias("travel_m"),
            F.count("*").alias("visits"),
            (F.count_if(F.col("customers_route_id").isNotNull()) / F.count("*")).alias("planned_share"),
        )
    )
