"""From raw documents to training sequences: rules, classifier, near duplicates, packing.

Each stage consumes the output of the previous stage. Inexpensive filters run first to reduce the
amount of data shuffled by later stages.

The filtering stages return the retained rows unchanged and preserve all columns, regardless of
column names or null values. Null text is treated as an empty string: the quality rules reject it,
and the other stages score, group and pack it as usual. Long texts are not truncated. Duplicate rows
get the same result from both quality filters and are removed during deduplication, which keeps the
lowest ID. Rows with a null ID are never treated as duplicates. Empty input produces empty output.

    python corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.classifier import classify
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.quality_rules import apply_quality_rules, fit_line_model
from tallyhouse.llm.queries import piece_manifest, quality_model, read_corpus
from tallyhouse.llm.tasks import filter_by_computed_columns, store
from tallyhouse.runtime import build_session


def keep_content(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are too short, repetitive or mostly boilerplate."""
    model = fit_line_model(docs)
    return filter_by_computed_columns(
        docs, lambda df: apply_quality_rules(df, model), "kept"
    )


def keep_high_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier.

    The classifier is trained on the labelled documents in `sf_dir`, including low-quality ones.
    """
    model = quality_model(spark, sf_dir)
    return filter_by_computed_columns(
        docs, lambda df: classify(df, model), "predicted = 1"
    )


def keep_originals(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one per group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its IDs and position."""
    return piece_manifest(pack_documents(docs))


STAGES = [
    ("quality_rules", keep_content),
    ("quality_classifier", keep_high_quality),
    ("near_duplicates", keep_originals),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in `sf_dir`.

    Each intermediate result is materialized, then released once the next one is materialized.
    """
    docs = read_corpus(spark, sf_dir)
    previous_result = None
    for _, stage in STAGES[:-1]:
        stage_result = store(stage(spark, docs, sf_dir))
        if previous_result is not None:
            previous_result.discard()
        docs = stage_result.rows
        previous_result = stage_result
    return STAGES[-1][1](spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
