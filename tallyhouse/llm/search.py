"""Exact BM25 search over an inverted index that is sharded by document.

Shards are built within each input partition, without a shuffle, and posting lists are bounded by
the shard size. The document count, mean document length and document frequencies are computed over
the whole corpus, so scores are comparable across shards and the merged top k is exact.

Terms are 64-bit hashes of words, split on ASCII whitespace and with A-Z lowercased.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm import arrays
from tallyhouse.llm.block_max import SCORE_UNIT, TopKCollector, Bm25, Shard
from tallyhouse.llm.tasks import (
    Batches,
    select_id_and_text,
    map_batches,
    rebatch_by_size,
    store,
)
from tallyhouse.llm.words import Words
from tallyhouse.operators.joins import lookup_join
from tallyhouse.runtime import create_scratch_folder, create_local_df

_SHARD_SCHEMA = """
    n_docs bigint, n_words bigint, doc_ids binary, lengths binary,
    terms array<bigint>, list_sizes array<bigint>, postings binary, frequencies binary
"""
_HIT_COLUMNS = {
    "query_id": "bigint",
    "rank": "int",
    "doc_id": "bigint",
    "score": "double",
}

Query = tuple[int, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SearchIndex:
    """Persisted index shards, one per row, with corpus-wide document and word counts."""

    shards: DataFrame
    n_docs: int
    n_words: int

    @classmethod
    def of(cls, shards: DataFrame) -> SearchIndex:
        """Create an index from existing shards, such as those written by earlier builds."""
        n_docs, n_words = shards.groupBy().sum("n_docs", "n_words").first()
        return cls(shards, n_docs or 0, n_words or 0)

    def document_frequencies(self) -> DataFrame:
        """Return the document frequency of each ``term`` in the ``holders`` column."""
        posting_sizes = self.shards.select(
            F.inline(F.arrays_zip("terms", "list_sizes"))
        )
        return posting_sizes.groupBy(F.col("terms").alias("term")).agg(
            F.sum("list_sizes").alias("holders")
        )


def build_index(
    docs: DataFrame, output_dir: str | None = None, shard_bytes: int = 16 << 20
) -> SearchIndex:
    """Index all rows with a non-null id, writing to a new ``output_dir`` or a scratch directory.

    Null or empty text is indexed as a document with no terms. Rows are not deduplicated.
    """

    def build_shards(batches: Batches) -> Batches:
        return (
            _build_index_shard(batch)
            for batch in rebatch_by_size(batches, "text", shard_bytes)
        )

    spark = docs.sparkSession
    output_dir = output_dir or f"{create_scratch_folder(spark, 'index')}/shards"
    texts = select_id_and_text(docs).filter("doc_id IS NOT NULL")
    map_batches(texts, build_shards, _SHARD_SCHEMA).write.parquet(output_dir)
    return SearchIndex.of(spark.read.schema(_SHARD_SCHEMA).parquet(output_dir))


def search(
    index: SearchIndex,
    queries: DataFrame,
    k: int = 10,
    bm25: Bm25 = Bm25(),
    block_terms: int = 2_000_000,
) -> DataFrame:
    """Return the top ``k`` documents for each ``query_id`` in ``queries``, using its full ``text``.

    The result has ``query_id``, ``rank``, ``doc_id`` and ``score``; ties go to the lower id. Each
    distinct query term counts once, with the IDF weight ``ln(1 + (N - n + 0.5) / (n + 0.5))``.
    Only documents containing a query term match, so an empty query has no hits. Rows with the same
    query id are combined into one query, and rows with a null id are skipped.

    The queries are broadcast in batches of about ``block_terms`` terms, at 16 bytes per term, and
    the index is scanned once per batch.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    spark = queries.sparkSession
    mean_length = index.n_words / index.n_docs if index.n_words else 1.0
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    results = [create_local_df(spark, [], _HIT_COLUMNS)]
    for query_batch in _batch_queries(_weight_query_terms(index, queries), block_terms):
        broadcast_queries = spark.sparkContext.broadcast(query_batch)
        search_partition = partial(
            _search_shards,
            queries=broadcast_queries,
            k=k,
            bm25=bm25,
            mean_length=mean_length,
        )
        hits = map_batches(
            index.shards,
            search_partition,
            "query_id bigint, doc_id bigint, score double",
        )
        top_hits = hits.withColumn("rank", F.row_number().over(rank_window)).filter(
            F.col("rank") <= k
        )
        results.append(store(top_hits.select(*_HIT_COLUMNS)).rows)
        broadcast_queries.destroy()
    return reduce(DataFrame.unionByName, results)


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words(pc.ascii_lower(texts))
    return words.hashes.view(np.int64), words.offsets


def _build_index_shard(docs: pa.RecordBatch) -> pa.RecordBatch:
    term_batches = [_terms(batch["text"]) for batch in rebatch_by_size([docs], "text")]
    lengths = np.concatenate([np.diff(offsets) for _, offsets in term_batches])
    encoded_terms = pa.array(
        np.concatenate([terms for terms, _ in term_batches])
    ).dictionary_encode()
    # Documents of similar length have similar impacts, so sorting tightens the block-max bounds.
    length_order = np.argsort(lengths, kind="stable")
    term_doc_keys = np.repeat(np.argsort(length_order), lengths)
    term_doc_keys |= encoded_terms.indices.to_numpy().astype(np.int64) << 32
    term_doc_keys.sort()
    run_offsets = arrays.run_offsets(term_doc_keys)
    postings = term_doc_keys[run_offsets[:-1]]
    single_row_offsets = np.array([0, len(encoded_terms.dictionary)])
    return pa.record_batch(
        {
            "n_docs": [len(docs)],
            "n_words": [len(term_doc_keys)],
            "doc_ids": [docs["doc_id"].to_numpy()[length_order].tobytes()],
            "lengths": [arrays.compress(lengths[length_order])],
            "terms": arrays.to_lists(encoded_terms.dictionary, single_row_offsets),
            "list_sizes": arrays.to_lists(
                np.bincount(postings >> 32), single_row_offsets
            ),
            "postings": [arrays.compress(postings & 0xFFFFFFFF)],
            "frequencies": [arrays.compress(np.diff(run_offsets))],
        }
    )


def _weight_query_terms(index: SearchIndex, queries: DataFrame) -> DataFrame:
    def tokenize_queries(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, "text"):
            terms, offsets = _terms(batch["text"])
            query_ids = batch["doc_id"].take(arrays.parent_indices(offsets))
            yield pa.record_batch({"query_id": query_ids, "term": terms})

    texts = select_id_and_text(
        queries.select(F.col("query_id").alias("doc_id"), "text")
    ).dropna()
    terms = store(
        map_batches(texts, tokenize_queries, "query_id bigint, term bigint").distinct()
    ).rows
    idf = F.log1p((index.n_docs - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    weights = store(index.document_frequencies()).rows.select(
        "term", idf.alias("weight")
    )
    by_query = lookup_join(terms, weights, ["term"], "inner").groupBy("query_id")
    weighted_queries = by_query.agg(
        F.collect_list(F.struct("term", "weight")).alias("terms")
    )
    return store(weighted_queries.select("query_id", "terms.term", "terms.weight")).rows


def _batch_queries(queries: DataFrame, block_terms: int) -> Iterator[list[Query]]:
    batch, size = [], 0
    for query_id, terms, weights in queries.toLocalIterator():
        batch.append(
            (query_id, np.array(terms, np.int64), np.array(weights) / SCORE_UNIT)
        )
        # Each query has a fixed memory overhead equivalent to a few dozen terms.
        size += len(terms) + 64
        if size >= block_terms:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _search_shards(
    batches: Batches, queries: Broadcast, k: int, bm25: Bm25, mean_length: float
) -> Batches:
    """Search a partition's shards sequentially, carrying top-k thresholds over between shards."""
    collectors = [TopKCollector(k) for _ in queries.value]
    for row in (row for batch in batches for row in batch.to_struct_array()):
        shard = _load_shard(row, bm25, mean_length)
        for (_, terms, weights), collector in zip(queries.value, collectors):
            shard.search(terms, weights, collector)
        del shard
    query_ids = [query_id for query_id, _, _ in queries.value]
    yield pa.record_batch(
        {
            "query_id": np.repeat(
                query_ids, [len(collector.scores) for collector in collectors]
            ),
            "doc_id": np.concatenate([collector.doc_ids for collector in collectors]),
            "score": np.concatenate([collector.scores for collector in collectors])
            * SCORE_UNIT,
        }
    )


def _load_shard(row: pa.StructScalar, bm25: Bm25, mean_length: float) -> Shard:
    lengths, postings, frequencies = (
        arrays.decompress(row[name].as_py())
        for name in ("lengths", "postings", "frequencies")
    )
    return Shard(
        doc_ids=np.frombuffer(row["doc_ids"].as_py(), np.int64),
        terms=row["terms"].values.to_numpy(),
        sizes=row["list_sizes"].values.to_numpy(),
        postings=postings,
        impacts=bm25.impacts(frequencies, (lengths / mean_length)[postings]),
    )
