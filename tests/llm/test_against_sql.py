"""Check that corpus queries with a SQL equivalent return the same schema and rows as DuckDB."""

import duckdb
import pyarrow.parquet as pq
import pytest

from aeromart.llm import queries
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "name", ["benchmark_contamination", "nearest_embeddings", "near_duplicate_groups"]
)
def test_query_matches_reference_sql(spark, medium, name):
    with duckdb.connect() as conn:
        for table_name in ("documents", "benchmark", "embeddings"):
            conn.register(table_name, pq.read_table(f"{medium}/{table_name}.parquet"))
        expected = conn.sql(queries.sql_statement(name)).to_arrow_table()
    assert_same_rows(getattr(queries, name)(spark, medium), expected)
