"""Taking in bookings that were exported as lines of `book_ref,book_date,total_amount`.

A line looks like `7QK2ZD,2024-03-20 14:03:00+03,18250.00`: local time with its offset in hours,
and an amount that may be empty. Nothing is trimmed or guessed; a line fits or is set aside.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.jobs.merging import MONTH, merge_by_month
from aeromart.operators.latest import latest_per_key
from aeromart.operators.pruning import prefilter_by_keys
from aeromart.sources import (
    SCHEMAS,
    Source,
    Target,
    open_tables,
    open_target,
    open_target_folder,
    scratch_tables,
)

BOOKING_COLUMNS = SCHEMAS["bookings"].names
MERGED_BOOKINGS = "merged_bookings"
LOADED = "loaded"

# Validation patterns for the three fields, anchored to match the whole value.
_BOOK_REF_PATTERN = r"\A[0-9A-Z]{6}\z"
_BOOK_DATE_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d[+-](0\d|1[0-4])\z"
)
_TOTAL_AMOUNT_PATTERN = r"\A(\d{1,8}\.\d\d)?\z"


def parse_export(lines_df: DataFrame) -> DataFrame:
    """Parse valid lines into booking columns and add `outcome`: `loaded` or the first error."""
    book_ref, book_date, total_amount = (F.get("fields", index) for index in range(3))
    outcome = (
        F.when(F.coalesce("raw_line", F.lit("")) == "", "blank")
        .when(F.col("raw_line") == ",".join(BOOKING_COLUMNS), "header")
        .when(F.size("fields") != len(BOOKING_COLUMNS), "bad_field_count")
        .when(~book_ref.rlike(_BOOK_REF_PATTERN), "bad_book_ref")
        .when(F.isnull("utc"), "bad_book_date")
        .when(~total_amount.rlike(_TOTAL_AMOUNT_PATTERN), "bad_total_amount")
        .otherwise(LOADED)
    )
    values = [book_ref, F.col("utc"), total_amount.try_cast("decimal(10,2)")]
    is_valid = F.col("outcome") == LOADED
    # Limit the split: one extra field is enough to reject a line.
    return (
        lines_df.withColumn(
            "fields", F.split("raw_line", ",", len(BOOKING_COLUMNS) + 1)
        )
        .withColumn("utc", _parse_utc_timestamp(book_date))
        .withColumn("outcome", outcome)
        .withColumns(
            {
                name: F.when(is_valid, value)
                for name, value in zip(BOOKING_COLUMNS, values)
            }
        )
        .drop("fields", "utc")
    )


def get_latest_bookings(lines_df: DataFrame) -> DataFrame:
    """Return the last valid record for each booking in the export."""
    valid_df = parse_export(lines_df).filter(F.col("outcome") == LOADED)
    latest_df = latest_per_key(
        valid_df.select("line_id", *BOOKING_COLUMNS), "book_ref", ["line_id"]
    )
    return latest_df.select(BOOKING_COLUMNS)


def booking_export_load(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Split the export into `exported_bookings` and `rejected_export_lines`; return all outcomes.

    Rejected lines are stored with their raw text and rejection reason, and never fail the job.
    """
    parsed_df = parse_export(open_tables(spark, source).booking_export)
    store = open_target(spark, target)
    is_valid = F.col("outcome") == LOADED
    bookings_df = store.replace(
        parsed_df.filter(is_valid).select("line_id", *BOOKING_COLUMNS),
        "exported_bookings",
    )
    rejected_df = store.replace(
        parsed_df.filter(~is_valid).select("line_id", "outcome", "raw_line"),
        "rejected_export_lines",
    )
    return rejected_df.drop("raw_line").unionByName(
        bookings_df.withColumn("outcome", F.lit(LOADED)), allowMissingColumns=True
    )


def booking_export_merge(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Upsert the export into `merged_bookings`, which is initialized from the source bookings.

    Each booking is inserted or updated from its last valid line; none is deleted. Only changed
    month partitions are rewritten, and readers see the previous version until the commit. Returns
    the table with an `outcome` relative to the source: `inserted`, `updated` or `unchanged`.
    """
    tables = open_tables(spark, source)
    table = open_target_folder(spark, target).table(spark, MERGED_BOOKINGS, MONTH)
    with scratch_tables("restated-bookings") as materialize:
        changes_df = materialize(get_latest_bookings(tables.booking_export))
        if table.exists():
            compared_df = _with_outcome(
                changes_df, prefilter_by_keys(table.read(), changes_df, "book_ref")
            )
            changes_df = materialize(
                compared_df.filter(F.col("outcome") != "unchanged").drop("outcome")
            )
        merge_by_month(
            table,
            tables.bookings,
            changes_df.select("book_ref"),
            changes_df,
            "book_date",
        )
    return _with_outcome(table.read(), tables.bookings)


def _with_outcome(bookings_df: DataFrame, baseline_df: DataFrame) -> DataFrame:
    values = F.struct("book_date", "total_amount")
    old_values = F.col("old")
    outcome = (
        F.when(old_values.isNull(), "inserted")
        .when(old_values == values, "unchanged")
        .otherwise("updated")
    )
    joined_df = bookings_df.join(
        baseline_df.select("book_ref", values.alias("old")), "book_ref", "left"
    )
    return joined_df.select(*BOOKING_COLUMNS, outcome.alias("outcome"))


def _parse_utc_timestamp(text: Column) -> Column:
    """Parse a local timestamp with an hour offset into UTC, or return null if it is invalid."""
    local_timestamp = F.substring(text, 1, 19).try_cast("timestamp_ntz")
    utc_offset = F.make_dt_interval(hours=F.substring(text, 20, 3).try_cast("int"))
    return F.when(text.rlike(_BOOK_DATE_PATTERN), local_timestamp - utc_offset)
