"""Flight network graph queries, with airport codes as nodes. Cancelled flights are excluded."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.operators.pagerank import pagerank
from aeromart.operators.paths import earliest_arrivals, shortest_path_lengths
from aeromart.plans.facts import ROUTE_KEY, is_cancelled, is_flyable
from aeromart.sources import Source, materialize, open_tables

MIN_CONNECTION_TIME = timedelta(minutes=45)
MAX_TRIP_DURATION = timedelta(hours=72)


def airport_fewest_legs(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the minimum number of legs for each reachable airport pair, ignoring flight times."""
    flights = open_tables(spark, source).flights.filter(~is_cancelled())
    return shortest_path_lengths(flights.select(ROUTE_KEY)).withColumnRenamed(
        "hops", "legs"
    )


def airport_network_importance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each airport's PageRank, weighting routes by flight count. Scores sum to 1."""
    flights = open_tables(spark, source).flights.filter(
        ~is_cancelled() & (F.col("departure_airport") != F.col("arrival_airport"))
    )
    return pagerank(flights.groupBy(ROUTE_KEY).count()).withColumnRenamed(
        "node", "airport_code"
    )


def earliest_arrival_from_hub(spark: SparkSession, source: Source) -> DataFrame:
    """Find the earliest scheduled arrival at every other airport from the busiest airport.

    One search starts at midnight on each day the hub has a departure. Connections require at least
    45 minutes, and airports that cannot be reached within 72 hours are omitted.
    """
    departures = materialize(
        open_tables(spark, source)
        .flights.filter(is_flyable())
        .groupBy(*ROUTE_KEY, "scheduled_departure")
        .agg(F.min("scheduled_arrival"), F.count("*"))
        .toDF("node", "next", "leaves", "arrives", "flights"),
        "departures",
    )
    hub = departures.groupBy("node").agg(F.sum("flights").alias("flights"))
    hub = hub.orderBy(F.desc("flights"), "node").limit(1)
    start_nodes = (
        departures.join(hub, "node", "left_semi")
        .select(F.to_date("leaves").alias("search"), "node")
        .distinct()
        .withColumn("ready", F.col("search").cast("timestamp_ntz"))
    )
    # A flight is only relevant to searches starting at most MAX_TRIP_DURATION before it departs.
    search_dates = F.sequence(
        F.to_date(F.col("leaves") - F.lit(MAX_TRIP_DURATION)), F.to_date("leaves")
    )
    timetable = departures.withColumn("search", F.explode(search_dates)).filter(
        F.col("arrives")
        <= F.col("search").cast("timestamp_ntz") + F.lit(MAX_TRIP_DURATION)
    )
    arrivals = earliest_arrivals(
        materialize(start_nodes, "starts"), timetable, MIN_CONNECTION_TIME
    )
    return arrivals.toDF("start_date", "airport_code", "earliest_arrival")
