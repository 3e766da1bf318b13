"""Queries that run the corpus operators with production settings on a data directory's tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import piece_codec, warc
from tallyhouse.llm.classifier import QualityModel, classify, fit_classifier
from tallyhouse.llm.language_model import score_documents
from tallyhouse.llm.near_duplicates import cluster_near_duplicates
from tallyhouse.llm.packing import pack_documents, explode_pieces
from tallyhouse.llm.quality_rules import apply_quality_rules, fit_line_model
from tallyhouse.llm.search import build_index, search
from tallyhouse.llm.tasks import store
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.runtime import create_scratch_folder
from tallyhouse.sources.tables import table_path


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``pages`` table from a data directory."""
    return spark.read.parquet(table_path(data_dir, table_name))


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether a row is in ``fold``, assigned by the CRC-32 of ``doc_id`` as a string."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a classifier for ``labels.quality``, holding out a quarter of the labels."""
    training_labels = read_corpus(spark, data_dir, "labels").filter(~in_fold(4, 2))
    return fit_classifier(read_corpus(spark, data_dir), training_labels)


def piece_manifest(sequences: DataFrame) -> DataFrame:
    """Return each document piece's position in the packed sequences and a checksum of its ids."""
    pieces = explode_pieces(sequences).withColumn("ids_crc32", F.crc32("ids"))
    return pieces.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and return the piece manifest."""
    return piece_manifest(pack_documents(read_corpus(spark, data_dir))).drop("ids")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a trigram model trained on 90% of the corpus."""
    return score_documents(read_corpus(spark, data_dir), training=~in_fold(10, 0))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to temporary WARC archives, read them back and hash each payload."""
    archive_dir = create_scratch_folder(spark, "archives")
    warc.write_archives(read_corpus(spark, data_dir, "pages"), archive_dir)
    digest_cols = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    captures = warc.read_archives(spark, archive_dir).withColumns(digest_cols)
    reference_cols = ["page_id", "record_id", "record_type", "refers_to_record"]
    resolved = warc.resolve_revisits(
        store(captures.select(*reference_cols, *digest_cols)).rows, list(digest_cols)
    )
    return resolved.select("page_id", *digest_cols, "record_type", "refers_to")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of all documents with a classifier trained on 75% of the labels."""
    scored = classify(read_corpus(spark, data_dir), quality_model(spark, data_dir))
    return scored.select(
        "doc_id", in_fold(4, 2).alias("held_out"), "score", "predicted"
    )


def most_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches for the text of each document whose id is divisible by 100."""
    docs = read_corpus(spark, data_dir)
    queries = docs.filter("doc_id % 100 = 0").select(
        F.col("doc_id").alias("query_id"), "text"
    )
    return search(build_index(docs), queries)


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document the minimum id in its cluster of exact and near duplicates."""
    return cluster_near_duplicates(read_corpus(spark, data_dir))


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode all documents, and hash both the token ids and the decoded text."""
    return piece_codec.round_trip(read_corpus(spark, data_dir)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unigram tokens of every document."""
    token_counts = count_tokens(read_corpus(spark, data_dir))
    return token_counts.select("doc_id", "n_pre_tokens", "n_tokens", "log_probability")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules to all documents, using a line model trained on the corpus."""
    docs = read_corpus(spark, data_dir)
    return apply_quality_rules(docs, fit_line_model(docs)).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *("base_failed", "kept", "n_lines", "n_content_lines", "content_share"),
    )
