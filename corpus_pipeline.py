"""From raw documents to packed training sequences, one stored stage after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.llm.host_quality import keep_good_documents
from fleetlens.llm.line_templates import PASSAGE, SHORT, TEMPLATE, without_repeated_lines
from fleetlens.llm.near_duplicates import keep_one_of_each_group
from fleetlens.llm.packing import pack_documents
from fleetlens.llm.quality_model import keep_likely_good
from fleetlens.llm.tokens import vocabulary_path
from fleetlens.operators.barrier import TEXT_ROWS, store
from fleetlens.sources.tables import table_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the text and host rules."""
    return keep_good_documents(docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, learned from the labels, takes for good ones."""
    return keep_likely_good(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that recur across documents; copies stay whole for the next stage."""
    return without_repeated_lines(docs, (TEMPLATE, SHORT), leave_copies=True)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, without the passages that an earlier document holds too.

    A near-duplicate that had lost its shared passages before would no longer
    be similar enough to go as a whole.
    """
    return without_repeated_lines(store(keep_one_of_each_group(docs), "single-documents"), (PASSAGE,))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences."""
    return pack_documents(docs, vocabulary_path("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("line dedup", line_dedup),
    ("near-duplicates", near_duplicates),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, storing what each one keeps."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"), TEXT_ROWS)
    return docs
