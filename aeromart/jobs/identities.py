"""Identity resolution for tickets without a passenger id (travel document number)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.functions import json_fields
from aeromart.operators.skew import salted_join
from aeromart.plans.facts import has_passenger_id
from aeromart.sources import Source, Target, materialize, open_tables, open_target

_MATCH_KEYS = ["contact", "name"]


def tickets_with_recovered_passengers(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Write all tickets to `identified_tickets`, filling missing passenger ids where unambiguous.

    Families share phones and names are not unique, so tickets must match on both name and phone or
    email, after normalizing case and whitespace. Returns the tickets that had no id, with an
    `outcome`: `recovered` if all matches resolve to one passenger, `ambiguous` if they resolve to
    several, else `unmatched`. Passenger queries can read the table in place of `tickets`.
    """
    tickets_df = open_tables(spark, source).tickets
    identified_df = tickets_df.filter(has_passenger_id())
    unidentified_df = tickets_df.filter(~has_passenger_id())
    # Comparing the min and max id checks uniqueness without collecting all candidates.
    id_lookup_df = (
        _extract_match_keys(identified_df)
        .groupBy(_MATCH_KEYS)
        .agg(F.min("passenger_id"), F.max("passenger_id"))
    )
    id_lookup_df = id_lookup_df.toDF(*_MATCH_KEYS, "lowest", "highest")
    matches_df = (
        salted_join(
            materialize(_extract_match_keys(unidentified_df), "clues"),
            id_lookup_df,
            _MATCH_KEYS,
        )
        .groupBy("ticket_no")
        .agg(
            F.min("lowest").alias("match"),
            (F.min("lowest") == F.max("highest")).alias("certain"),
        )
    )
    is_unique = F.col("certain")
    outcome = (
        F.when(is_unique, "recovered")
        .when(~is_unique, "ambiguous")
        .otherwise("unmatched")
    )
    resolved_df = unidentified_df.join(matches_df, "ticket_no", "left").withColumns(
        {"passenger_id": F.when(is_unique, F.col("match")), "outcome": outcome}
    )
    all_tickets_df = identified_df.unionByName(
        resolved_df.drop("match", "certain"), allowMissingColumns=True
    )
    written_df = open_target(spark, target).replace(
        all_tickets_df, "identified_tickets"
    )
    return written_df.filter(F.isnotnull("outcome")).select(
        "ticket_no", "passenger_id", "outcome"
    )


def _extract_match_keys(tickets_df: DataFrame) -> DataFrame:
    """Return one row per ticket and contact (phone or email), with normalized contact and name."""
    normalized_name = F.trim(F.regexp_replace(F.lower("passenger_name"), r"\s+", " "))
    return (
        tickets_df.withColumn("details", json_fields("contact_data", "phone", "email"))
        .select(
            "*", F.explode(F.array("details.phone", "details.email")).alias("contact")
        )
        .select(
            "ticket_no", "passenger_id", F.lower(F.trim("contact")), normalized_name
        )
        .toDF("ticket_no", "passenger_id", *_MATCH_KEYS)
        .filter((F.col("contact") != "") & (F.col("name") != ""))
    )
