"""Test that each query with reference SQL returns the same columns, types and rows as DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from aeromart import streaming
from aeromart.catalog import queries
from aeromart.session import QUERY_SETTINGS, using_settings
from tests.support import LARGE_DATA_SETTINGS, SQL, assert_same_rows, run_sql

QUERIES = queries()

# Spark config overrides for each dataset fixture.
SETTINGS_BY_DATASET = {
    "medium": {},
    "awkward": {},
    "empty": {},
    "skewed": LARGE_DATA_SETTINGS,
}


@pytest.fixture(scope="module", params=SETTINGS_BY_DATASET)
def trial(spark, request):
    """Yield a dataset folder and a future for each selected query, keyed by query name.

    These small plans use only one core each, so several run concurrently in separate sessions.
    Streaming queries run serially because PySpark cannot start its first two concurrently.
    """
    folder = request.getfixturevalue(request.param)
    settings = {
        key: spark.conf.get(key) for key in QUERY_SETTINGS
    } | SETTINGS_BY_DATASET[request.param]
    cases = [
        item.callspec.params
        for item in request.session.items
        if "trial" in item.fixturenames
    ]
    query_names = [case["name"] for case in cases if case["trial"] == request.param]

    def run_query(name: str):
        session = spark.newSession()
        with using_settings(session, settings):
            return QUERIES[name](session, folder).toArrow()

    batch_pool = ThreadPoolExecutor(6)
    streaming_pool = ThreadPoolExecutor(1)
    pool_by_query = dict.fromkeys(streaming.__all__, streaming_pool)
    yield folder, {
        name: pool_by_query.get(name, batch_pool).submit(run_query, name)
        for name in query_names
    }
    for pool in (batch_pool, streaming_pool):
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(trial, name):
    folder, futures = trial
    assert_same_rows(futures[name].result(), run_sql(SQL[name], folder))


@pytest.mark.parametrize(
    "name", ["flights_per_day", "passengers_per_day", "tickets_per_booking_day"]
)
def test_time_series_are_sorted_by_date_with_nulls_last(spark, awkward, name):
    *dates, last_date = [row.date for row in QUERIES[name](spark, awkward).collect()]
    assert dates == sorted(dates) and last_date is None
