"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the directory of the corpus tables.
All stages but the last preserve the input columns, including extra columns of any name. Every
stage processes texts of any length without truncation and returns empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.llm.decontamination import Contamination
from aeromart.llm.findings import join_findings, row_key, temp_column_name
from aeromart.llm.language_id import identify_languages
from aeromart.llm.language_model import LanguageModel
from aeromart.llm.near_duplicates import NearDuplicates
from aeromart.llm.personal_data import PersonalData
from aeromart.llm.queries import packing_manifest, read_table
from aeromart.sources import ScratchTable, materialize

MIN_LANGUAGE_CONFIDENCE = 0.65


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose language is confidently identified, and set `lang` to that language.

    The input `lang` is both the training label and the declared language, and `source` is used as
    the host; either may be null. Texts that are null, empty or have no letters are dropped. If no
    row has a `lang` to train on, all rows are dropped. Duplicate rows get the same result.
    """
    join_key = row_key("doc_id", "text")
    predictions = identify_languages(
        docs,
        LanguageModel.train(docs),
        docs.text,
        carry=[join_key.alias("key"), "lang"],
        declared=docs.lang,
        host=docs.source,
    )
    is_confident = F.col("confidence") >= MIN_LANGUAGE_CONFIDENCE
    changes = (
        predictions.filter(~is_confident | ~F.col("language").eqNullSafe(F.col("lang")))
        .groupBy("key")
        .agg(F.min(F.when(is_confident, F.col("language"))).alias("language"))
    )
    lang = F.col("lang")
    labeled_docs = join_findings(
        docs,
        join_key,
        materialize(changes, "language-changes"),
        lambda change: {
            "lang": F.when(change.isNull(), lang).otherwise(change["language"])
        },
    )
    return labeled_docs.filter(lang.isNotNull())


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate group, and deduplicate rows.

    Texts with no words are never treated as near-duplicates.
    """
    return NearDuplicates(docs).deduplicated()


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows with no benchmark passage, including null or empty texts and duplicate rows."""
    return Contamination(
        docs, read_table(spark, sf_dir, "benchmark")
    ).without_documents()


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags, keeping all rows. Update `n_chars` if the text changes."""
    original_hash_col = temp_column_name("original")
    masked_docs = PersonalData(
        docs.withColumn(original_hash_col, F.xxhash64("text"))
    ).masked()
    is_unchanged = F.xxhash64("text") == F.col(original_hash_col)
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    return masked_docs.withColumn("n_chars", n_chars).drop(original_hash_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the sequence and offset of each document chunk. A null or empty text is one token."""
    return packing_manifest(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Each stage's output is materialized as Parquet in the shared scratch directory, so losing an
    executor only recomputes part of one stage. Each output is deleted once the next is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    current_output = None
    for name, stage in STAGES:
        previous_output = current_output
        current_output = ScratchTable(stage(spark, docs, sf_dir), name)
        if previous_output:
            previous_output.discard()
        docs = current_output.rows
    return docs
