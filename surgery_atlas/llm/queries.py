"""Queries that run each corpus operator on its full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from surgery_atlas.llm import language_id, quality, secret_scan
from surgery_atlas.llm.line_dedup import deduplicate_lines
from surgery_atlas.llm.mixing import build_mixing_plan
from surgery_atlas.llm.nearest_neighbours import nearest_neighbours
from surgery_atlas.llm.packing import pack_documents, with_checksums
from surgery_atlas.llm.page_text import extract_main_text
from surgery_atlas.llm.simhash import simhash_components
from surgery_atlas.llm.token_counts import count_tokens
from surgery_atlas.sources.tables import table_path

# Every 20th vector is a query, and one document in 5 is held out of language ID training.
QUERY_STRIDE = 20
FOLDS = 5


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product of each embedding whose id is divisible by 20."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % QUERY_STRIDE == 0), k=20
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest for base rules, and spans for all rules."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return secret_scan.secrets_by_document(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that are near duplicates of earlier lines in the corpus."""
    return deduplicate_lines(read_corpus(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word counts, filter result and underlying fertility metrics."""
    return quality.assess_quality(read_corpus(spark, data_dir)).select(
        *("doc_id", *quality.COUNT_COLUMNS, "base_failed", "kept"),
        *("rejected_by", "script", "n_tokens", *quality.METRIC_COLUMNS),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and draw.

    The mixture upweights underrepresented sources, languages and topics.
    """
    return build_mixing_plan(read_corpus(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and checksum."""
    return with_checksums(pack_documents(read_corpus(spark, data_dir))).drop("ids")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unigram tokens in each document."""
    return count_tokens(read_corpus(spark, data_dir))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using models trained with one of five folds held out."""
    docs = read_corpus(spark, data_dir)
    fold = crc32(col("doc_id").cast("string").cast("binary")) % FOLDS
    models = language_id.fit_language_models(docs.filter(fold != 0))
    return language_id.identify_languages(docs, models).select(
        "doc_id", fold.eqNullSafe(0).alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate component."""
    return simhash_components(read_corpus(spark, data_dir))
