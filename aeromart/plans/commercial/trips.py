"""Trip analytics over each ticket's segments (legs), ordered by departure.

A leg is a transfer if it departs from the previous leg's arrival airport within 24 hours of that
arrival. Consecutive legs connected by transfers form one journey.
"""

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from aeromart.functions import all_present, mean_of, money, seconds_between
from aeromart.operators.sequences import Sequences, lag_scan, running_total
from aeromart.operators.sizes import (
    is_broadcastable,
    shuffle_partitions,
    spark_will_broadcast,
)
from aeromart.plans.facts import (
    FLIGHT_SORT_KEY,
    ROUTE_KEY,
    SEGMENT_KEY,
    is_cancelled,
    has_scheduled_departure,
    segment_skew_probe,
    with_flight,
)
from aeromart.sources import Source, Tables, materialize, open_tables

MAX_LAYOVER_SECONDS = 24 * 60 * 60
MIN_SAFE_LAYOVER_SECONDS = 30 * 60


def ticket_itineraries(spark: SparkSession, source: Source) -> DataFrame:
    """Return each ticket's route string, origin, destination, price and number of route gaps.

    Flights of any status are included. Each leg starts as a single-leg trip, and trips are then
    concatenated in order, so a very long itinerary can be merged from partial results.
    """
    tables = open_tables(spark, source)
    flights = tables.flights.filter(has_scheduled_departure()).select(
        *FLIGHT_SORT_KEY, *ROUTE_KEY
    )
    legs = _get_legs(tables, flights, "amount").select(
        "ticket_no",
        *FLIGHT_SORT_KEY,
        F.col("departure_airport").alias("origin"),
        F.col("arrival_airport").alias("destination"),
        F.concat_ws("-", *ROUTE_KEY).alias("route"),
        F.lit(1).alias("legs"),
        F.lit(0).alias("gaps"),
        "amount",
    )
    trips = _sequence_legs(legs, tables).fold(_concatenate_trips)
    return trips.select(
        "ticket_no",
        "legs",
        "route",
        "origin",
        "destination",
        F.col("scheduled_departure").alias("first_departure"),
        "gaps",
        ((F.col("legs") > 1) & (F.col("origin") == F.col("destination"))).alias(
            "is_round_trip"
        ),
        money("amount").alias("amount"),
    )


def transfers_per_airport_day(spark: SparkSession, source: Source) -> DataFrame:
    """Return the transfer count, mean layover and at-risk count per airport and arrival date.

    A transfer is at risk if its actual layover was shorter than 30 minutes.
    """
    tables = open_tables(spark, source)
    flights = _operating_flights(tables, "actual_departure", "actual_arrival")
    legs = _get_legs(tables, flights)
    actual_layover_seconds = seconds_between(
        "inbound.actual_arrival", "actual_departure"
    )
    return (
        _sequence_legs(legs, tables)
        .scan(
            inbound=lag_scan("arrival_airport", "scheduled_arrival", "actual_arrival")
        )
        .rows()
        .filter(_is_transfer())
        .groupBy(
            F.col("departure_airport").alias("airport_code"),
            F.to_date("inbound.scheduled_arrival").alias("date"),
        )
        .agg(
            F.count("*").alias("transfers"),
            (mean_of(F.sum(_layover_seconds()), F.count("*")) / 60).alias(
                "avg_layover_minutes"
            ),
            F.count_if(actual_layover_seconds < MIN_SAFE_LAYOVER_SECONDS).alias(
                "at_risk"
            ),
        )
    )


def origin_destination_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate journeys, nonstop journeys and revenue per origin-destination pair."""
    tables = open_tables(spark, source)
    sort_key = F.struct(*FLIGHT_SORT_KEY)
    journeys = (
        _sequence_priced_legs(tables, _operating_flights(tables))
        .scan(inbound=lag_scan("arrival_airport", "scheduled_arrival"))
        .scan(journey_no=running_total(F.when(_is_transfer(), 0).otherwise(1)))
        .summarize(
            ["journey_no"],
            F.min_by("departure_airport", sort_key).alias("origin"),
            F.max_by("arrival_airport", sort_key).alias("destination"),
            F.count("*").alias("legs"),
            F.sum("amount").alias("amount"),
        )
    )
    return journeys.groupBy("origin", "destination").agg(
        F.count("*").alias("journeys"),
        F.count_if(F.col("legs") == 1).alias("nonstop_journeys"),
        money(F.sum("amount")).alias("revenue"),
    )


def unserved_markets(spark: SparkSession, source: Source) -> DataFrame:
    """Return journeys and revenue for airport pairs with transfer traffic but no nonstop flight.

    These markets are candidates for new routes.
    """
    tables = open_tables(spark, source)
    market_key = ["origin", "destination"]
    served = (
        tables.flights.filter(~is_cancelled())
        .select(ROUTE_KEY)
        .distinct()
        .toDF(*market_key)
    )
    return (
        origin_destination_demand(spark, tables)
        .filter(F.col("origin") != F.col("destination"))
        .join(served, market_key, "left_anti")
        .select(*market_key, "journeys", "revenue")
    )


def _operating_flights(tables: Tables, *columns: str) -> DataFrame:
    has_schedule = all_present("scheduled_departure", "scheduled_arrival")
    return tables.flights.filter(has_schedule & ~is_cancelled()).select(
        *FLIGHT_SORT_KEY, *ROUTE_KEY, "scheduled_arrival", *columns
    )


def _get_legs(tables: Tables, flights: DataFrame, *columns: str) -> DataFrame:
    """Join segments to `flights`. Deduplication happens later, when the legs are sequenced."""
    return with_flight(
        tables.ticket_flights.select(*SEGMENT_KEY, *columns), flights, tables
    )


def _sequence_legs(
    legs: DataFrame, tables: Tables, num_tasks: int | None = None
) -> Sequences:
    probe = segment_skew_probe(tables)
    return Sequences.of(
        legs, ["ticket_no"], FLIGHT_SORT_KEY, probe, drop_copies=True, tasks=num_tasks
    )


def _sequence_priced_legs(tables: Tables, flights: DataFrame) -> Sequences:
    """Sequence the legs on `flights` with their `amount`, encoding them to reduce shuffle size.

    Airport pairs are dictionary-encoded as route numbers and arrival times are stored as
    durations. Both compress far better and are decoded after the sort. The route count is bounded
    by the number of airport pairs, regardless of traffic. If the route lookup is still too large
    to broadcast, the legs are shuffled unencoded.
    """
    # A struct join key is null-safe: a route with a null airport still matches itself.
    route = F.struct(*ROUTE_KEY).alias("route")
    routes = flights.select(route).distinct().repartition(1)
    routes = materialize(
        routes.withColumn("route_no", F.monotonically_increasing_id()), "routes"
    )
    if not is_broadcastable(routes):
        return _sequence_legs(_get_legs(tables, flights, "amount"), tables)

    def encode(df: DataFrame) -> DataFrame:
        duration = (F.col("scheduled_arrival") - F.col("scheduled_departure")).alias(
            "duration"
        )
        return df.select("*", route, duration).join(F.broadcast(routes), "route")

    def decode(df: DataFrame) -> DataFrame:
        arrival = (F.col("scheduled_departure") + F.col("duration")).alias(
            "scheduled_arrival"
        )
        return df.join(F.broadcast(routes), "route_no").select("*", "route.*", arrival)

    # Spark cannot estimate a join's output size, so encode afterwards if it would broadcast flights.
    if spark_will_broadcast(flights):
        legs = encode(_get_legs(tables, flights, "amount"))
    else:
        legs = _get_legs(tables, encode(flights), "amount")
    legs = legs.select(
        "flight_id",
        "amount",
        "ticket_no",
        "scheduled_departure",
        "route_no",
        "duration",
    )
    # AQE coalesces partitions by compressed size, which would give each task more rows to sort.
    num_tasks = (
        None
        if is_broadcastable(tables.ticket_flights)
        else shuffle_partitions(tables.spark)
    )
    return _sequence_legs(legs, tables, num_tasks).widen(decode)


def _layover_seconds() -> Column:
    return seconds_between("inbound.scheduled_arrival", "scheduled_departure")


def _is_transfer() -> Column:
    same_airport = F.col("inbound.arrival_airport") == F.col("departure_airport")
    return same_airport & _layover_seconds().between(0, MAX_LAYOVER_SECONDS)


def _concatenate_trips(trips: GroupedData) -> DataFrame:
    """Concatenate each group's trips in departure order into one trip with the same columns."""
    trip_struct = F.struct(*FLIGHT_SORT_KEY, "origin", "destination", "route")
    aggregated = trips.agg(
        F.sort_array(F.collect_list(trip_struct)).alias("pieces"),
        *[F.sum(name).alias(name) for name in ("legs", "gaps", "amount")],
    )
    sorted_trips = F.col("pieces")
    first = F.element_at(sorted_trips, 1)
    last = F.element_at(sorted_trips, -1)
    trips_after_gap = F.filter(
        sorted_trips,
        lambda trip, i: trip["origin"] != F.get(sorted_trips, i - 1)["destination"],
    )
    return aggregated.withColumns(
        {
            **{name: first[name] for name in (*FLIGHT_SORT_KEY, "origin")},
            "destination": last["destination"],
            "route": F.array_join(sorted_trips["route"], ","),
            "gaps": F.col("gaps") + F.size(trips_after_gap),
        }
    ).drop("pieces")
