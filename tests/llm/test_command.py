"""Tests for the corpus query CLI."""

from aeromart.llm.__main__ import main
from aeromart.llm.queries import nearest_embeddings
from tests.support import assert_same_rows


def test_writes_result_to_directory_named_after_query(spark, small, tmp_path):
    main(["nearest_embeddings", "--source", small, "--target", str(tmp_path)])
    output_df = spark.read.parquet(str(tmp_path / "nearest_embeddings"))
    assert_same_rows(output_df, nearest_embeddings(spark, small))
