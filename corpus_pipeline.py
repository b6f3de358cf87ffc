"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. Its output
is written to shared storage and read back, so losing an executor reruns only that executor's
tasks. See each stage's operator for how edge-case rows are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surgery_atlas.llm.line_dedup import drop_duplicate_lines
from surgery_atlas.llm.mixing import mix_documents
from surgery_atlas.llm.packing import pack_documents, with_checksums
from surgery_atlas.llm.quality import filter_by_quality
from surgery_atlas.llm.queries import read_corpus
from surgery_atlas.llm.simhash import drop_near_duplicates
from surgery_atlas.workspace import releasing_scratch, scratch_folder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and tokenisation outliers for their language."""
    return filter_by_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines. A document that loses all its lines is kept with empty text."""
    return drop_duplicate_lines(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster. Also deduplicates repeated rows and empty texts."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample to target token proportions by source, language and topic, dropping empty texts."""
    return mix_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 4,096-token sequences: one row per segment, with its ids and checksum."""
    return with_checksums(pack_documents(docs))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("source_mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's scratch tables are deleted as soon as its output is written.
    """
    docs = read_corpus(spark, sf_dir)
    for stage_name, stage_fn in STAGES:
        path = scratch_folder(spark, stage_name)
        with releasing_scratch(spark):
            stage_fn(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
