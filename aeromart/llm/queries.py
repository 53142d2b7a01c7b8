"""Queries that run the operators with production settings on a folder of corpus tables.

Results contain counts, offsets and digests instead of text, so they are safe to share and compare.
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.llm.decontamination import Contamination
from aeromart.llm.expressions import null_to_empty
from aeromart.llm.language_id import identify_languages
from aeromart.llm.language_model import LanguageModel
from aeromart.llm.near_duplicates import NearDuplicates
from aeromart.llm.packing import pack_sequences
from aeromart.llm.personal_data import KINDS, SEED_KINDS, PersonalData
from aeromart.llm.secret_ledger import BASE_RULES, SecretLedger
from aeromart.llm.sharding import assign_shards
from aeromart.llm.spans import format_spans
from aeromart.llm.tokens import default_tokenizer_file, token_pieces
from aeromart.llm.top_k import quantize, top_inner_products
from aeromart.llm.toxicity import ToxicityModel
from aeromart.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls, weak_label
from aeromart.llm.web import declared_language, extract_host, visible_text
from aeromart.operators.sizes import broadcast_if_small
from aeromart.sources.scratch import scratch_folder

SHARDS = 8
SEQUENCE_TOKENS = 2048

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def sql_statement(name: str) -> str:
    """Return the reference DuckDB SQL for the query `name`."""
    return files(__package__).joinpath(f"{name}.sql").read_text()


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to allow or block each page, with the rule or the template that decides."""
    label = weak_label(F.col("url"), F.col("html"), URL_RULES)
    return classify_urls(read_table(spark, folder, "pages"), label, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document overlap benchmark passages, and which items match."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    report = Contamination(docs, benchmark).report()
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return every 50th embedding's top 5 neighbours by inner product, after quantizing to 1/256."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", quantize(F.col("embedding"), 256).alias("vector")
    )
    return top_inner_products(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def corpus_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of every document and page; each row has a `doc_id` or a `page_id`.

    The text model is trained on the document labels. Pages add their markup and URL as signals.
    Documents add only their source, which is used as the host.
    """
    docs, pages = (read_table(spark, folder, name) for name in ("documents", "pages"))
    parsed_pages = pages.select(
        "page_id",
        visible_text(pages.html).alias("text"),
        declared_language(pages.html).alias("declared"),
        extract_host(pages.url).alias("host"),
    )
    corpus = docs.select("doc_id", "text", docs.source.alias("host")).unionByName(
        parsed_pages, True
    )
    model = LanguageModel.train(docs)
    return identify_languages(
        corpus, model, corpus.text, ["doc_id", "page_id"], corpus.declared, corpus.host
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, keeping identical texts adjacent.

    Changing the shard count rebalances all shards, so `grown_shard` is always null.
    """
    text = null_to_empty("text")
    size = F.octet_length(text).cast("long") + 1
    sharded = assign_shards(
        read_table(spark, folder, "documents"), SHARDS, F.xxhash64(text), size
    )
    return sharded.select(
        "doc_id",
        size.alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return packing_manifest(read_table(spark, folder, "documents"))


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Return the packed chunks of `docs`, with a checksum in place of each chunk's token ids."""
    chunks = token_pieces(docs, default_tokenizer_file(), SEQUENCE_TOKENS)
    return pack_sequences(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the copy to keep."""
    return NearDuplicates(read_table(spark, folder, "documents")).groups()


def document_secrets(
    spark: SparkSession, folder: str, ledger: str | None = None
) -> DataFrame:
    """Scan each document for secrets. Pass a `ledger` folder to make later scans incremental."""
    ledger = ledger or scratch_folder(spark, "secret-ledger").path
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    kinds = [rule.kind for rule in BASE_RULES]
    digest_cols = _span_digest(
        kinds, base=_filter_spans_by_kind(*kinds), everything=F.col("spans")
    )
    return SecretLedger(spark, ledger).scan(docs).select("doc_id", *digest_cols)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return the PII spans in each document, ordered by kind."""
    report = PersonalData(read_table(spark, folder, "documents")).report()
    seed_spans, all_spans = (
        F.concat(*map(_filter_spans_by_kind, kinds)) for kinds in (SEED_KINDS, KINDS)
    )
    return report.select("doc_id", *_span_digest(SEED_KINDS, seed_spans, all_spans))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity, holding out 20% of the labels for evaluation.

    The training labels supply the positive examples, and their toxic fraction is the class prior.
    """
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    train_labels = labels.filter(~held_out)
    n_toxic, n_labelled = train_labels.agg(
        F.count_if(train_labels.toxic == 1), F.count("toxic")
    ).first()
    toxic_ids = broadcast_if_small(train_labels.filter("toxic = 1").select("doc_id"))
    prior = (n_toxic + 0.5) / (n_labelled + 2)
    model = ToxicityModel.train(
        docs.join(toxic_ids, "doc_id", "left_semi"), docs, prior
    )
    scored = model.score(docs, ["doc_id", held_out.alias("held_out")])
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def _span_digest(kinds: list[str], base: Column, everything: Column) -> list[Column]:
    return [
        *[
            F.size(_filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ],
        F.sha2(format_spans(base), 256).alias("base_sha256"),
        format_spans(everything).alias("spans"),
    ]
