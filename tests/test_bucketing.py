"""Test that a bucketed warehouse gives the same results with fewer shuffles."""

import pytest
from pyspark.errors import AnalysisException

from aeromart import CatalogStore, open_tables
from aeromart.jobs import bucketed_warehouse_load
from aeromart.jobs.bucketing import BUCKET_KEYS
from aeromart.plans.mart import bookings_per_airport_day
from aeromart.plans.operations import oversold_cabins
from tests.support import SQL, assert_same_rows, read_tables, run_sql, get_shuffle_keys


def count_ticket_shuffles(df) -> int:
    return sum(
        "ticket_no" in keys or "book_ref" in keys for keys in get_shuffle_keys(df)
    )


def test_bucketing_avoids_shuffling_segments_by_ticket(
    spark, awkward, database, as_if_huge
):
    warehouse = CatalogStore(database)
    layout = bucketed_warehouse_load(spark, awkward, warehouse)
    assert dict(layout.dropna().collect()) == BUCKET_KEYS

    # The remaining shuffle repartitions tickets for the join with segments.
    for query, shuffles_before, shuffles_after in (
        (oversold_cabins, 1, 0),
        (bookings_per_airport_day, 4, 1),
    ):
        unbucketed = query(spark, awkward)
        bucketed = query(spark, warehouse)
        assert (count_ticket_shuffles(unbucketed), count_ticket_shuffles(bucketed)) == (
            shuffles_before,
            shuffles_after,
        )
        assert_same_rows(bucketed, run_sql(SQL[query.__name__], awkward))


def test_table_with_hot_key_is_copied_without_bucketing(
    spark, skewed, database, as_if_huge
):
    warehouse = CatalogStore(database)
    layout = dict(bucketed_warehouse_load(spark, skewed, warehouse).collect())
    assert (layout["ticket_flights"], layout["bookings"]) == (None, "book_ref")
    copied_segments = open_tables(spark, warehouse).ticket_flights
    assert_same_rows(copied_segments, read_tables(skewed)["ticket_flights"])


def test_rejects_existing_tables_and_folder_targets(spark, awkward, database, tmp_path):
    warehouse = CatalogStore(database)
    warehouse.write(open_tables(spark, awkward).flights, "flights")
    with pytest.raises(AnalysisException, match="already exists"):
        bucketed_warehouse_load(spark, awkward, warehouse)
    with pytest.raises(TypeError, match="catalog"):
        bucketed_warehouse_load(spark, awkward, tmp_path)
