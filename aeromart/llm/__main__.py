"""Run a corpus query over a folder of Parquet tables, and store its result under its name."""

import argparse
from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import SparkSession

from aeromart.llm import queries
from aeromart.session import build_session
from aeromart.sources import FolderStore, scratch_scope

QUERIES = (
    queries.url_verdicts,
    queries.benchmark_contamination,
    queries.nearest_embeddings,
    queries.corpus_languages,
    queries.document_shards,
    queries.packed_sequences,
    queries.document_secrets,
    queries.near_duplicate_groups,
    queries.personal_data_spans,
    queries.toxicity_scores,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query, and remove its scratch tables afterwards."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(prog="aeromart.llm", description=__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument(
        "--source", required=True, help="the folder of the corpus tables"
    )
    parser.add_argument("--target", required=True, help="the folder for the result")
    parser.add_argument("--master", help="the Spark master, if not run by spark-submit")
    args = parser.parse_args(argv)
    active = SparkSession.getActiveSession()
    session = nullcontext(active) if active else build_session(args.query, args.master)
    with session as spark, scratch_scope(spark):
        FolderStore(args.target).replace(
            queries_by_name[args.query](spark, args.source), args.query
        )


if __name__ == "__main__":
    main()
