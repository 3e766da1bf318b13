"""Cluster near-duplicate documents using locality-sensitive hashing (LSH).

Texts whose Order MinHash sketches match in a band share a *bucket*. Every pair in a bucket is a
candidate, candidates that pass banded alignment become edges, and each connected component is a
cluster. Bucket sizes are not capped, but the full set of pairs is never materialized:

- Exact duplicates are removed first.
- Buckets are compared within tasks, in bounded-size *tiles* that emit only spanning edges.
- A bucket too large for one tile is first compared against a single leader, which connects a large
  group of near duplicates at linear cost. Texts that are already connected are not compared again.
- Oversized buckets whose texts only share a passage are pruned by shingle overlap: a text cannot
  have an edge to another component unless enough of its shingles occur there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import arrays
from tallyhouse.llm.order_minhash import Shingles, SimilarityConfig
from tallyhouse.llm.tasks import (
    Batches,
    rebatch_by_key,
    select_id_and_text,
    map_batches,
    store,
    with_computed_columns,
)
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.dedupe import first_per_key
from tallyhouse.operators.joins import lookup_join

# Keep pruning oversized buckets while each pass leaves at most this fraction of their load.
_EXTRA_PASS_THRESHOLD = 0.7

# IDs may not be unique, so documents are keyed by ID and text hash.
_DOC_KEY_COLUMNS = ["doc_id", "digest"]


@dataclass(frozen=True)
class TilingConfig:
    """Approximate text and shingle limits for one part of a bucket. A tile holds two parts."""

    part_texts: int = 400
    part_shingles: int = 400_000

    def load(self, shingles: Column) -> Column:
        """Return how much of a part's capacity a text uses, measured in shingles."""
        return F.greatest(shingles, F.lit(self.part_shingles // self.part_texts))

    def parts(self, load: Column) -> Column:
        """Return the number of parts needed for the given total load."""
        return F.ceil(load / self.part_shingles)


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the lowest ID in its near-duplicate cluster.

    Texts that differ only in case and whitespace are exact duplicates, so all texts without words,
    including nulls, form one cluster. Each row is clustered by its own text: sharing an ID does not
    connect different texts. Rows with a null ID are not compared and get a null ``class_id``.
    ``tiling`` only affects the execution plan, never the result.
    """
    clusters = _DuplicateClusters(docs, similarity, tiling)
    cluster_ids = clusters.heads.selectExpr("component", "doc_id AS class_id")
    assignments = lookup_join(
        clusters.members, cluster_ids, ["component"], weighed_on=clusters.components
    )
    with_id = clusters.sketches.filter("doc_id IS NOT NULL").select(
        "doc_id", "fingerprint"
    )
    clustered = lookup_join(
        with_id, assignments.select("fingerprint", "class_id"), ["fingerprint"]
    )
    without_id = clusters.sketches.filter("doc_id IS NULL").selectExpr(
        "doc_id", "doc_id AS class_id"
    )
    return clustered.select("doc_id", "class_id").unionByName(without_id)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the full row with the lowest ID in each cluster, plus all rows with a null ID.

    An ID is kept once for each cluster in which it is the lowest, so duplicate IDs never cause a
    text to be lost. Ties are broken deterministically by text hash, then by the other columns.
    """
    rows = (
        _with_text_digest(docs, F.struct("*").alias("row"))
        .drop("text")
        .filter("doc_id IS NOT NULL")
    )
    deduplicated = first_per_key(
        rows, _DOC_KEY_COLUMNS, [F.col("row").dropFields("text").cast("string")]
    )
    representatives = deduplicated.join(
        _DuplicateClusters(docs, similarity, TilingConfig()).heads,
        _DOC_KEY_COLUMNS,
        "left_semi",
    )
    return representatives.select("row.*").union(docs.filter(F.col("doc_id").isNull()))


def _with_text_digest(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    return select_id_and_text(docs, *extra_columns).withColumn(
        "digest", F.xxhash64("text")
    )


class _DuplicateClusters:
    """Near-duplicate clusters of a corpus, computed on a graph with one ``node`` per distinct text.

    ``sketches`` has one row per document. ``members`` maps each ``fingerprint`` to its
    ``component``, while ``components`` covers only nodes with edges. ``heads`` holds the lowest
    document key in each component.
    """

    def __init__(
        self, docs: DataFrame, similarity: SimilarityConfig, tiling: TilingConfig
    ) -> None:
        texts = _with_text_digest(docs)
        min_doc_key = F.min(F.struct(*_DOC_KEY_COLUMNS)).alias("first")
        self.sketches = store(_compute_sketches(texts, similarity)).rows
        by_fingerprint = self.sketches.filter("doc_id IS NOT NULL").groupBy(
            "fingerprint"
        )
        nodes = by_fingerprint.agg(
            min_doc_key, *(F.first(c).alias(c) for c in ("size", "buckets"))
        )
        nodes = nodes.select("fingerprint", "first.*", "size", "buckets")
        nodes = store(nodes.withColumn("node", F.monotonically_increasing_id())).rows

        self.components = _EdgeFinder(texts, nodes, similarity, tiling).components()
        members = nodes.select("fingerprint", "node", *_DOC_KEY_COLUMNS)
        members = members.join(self.components, "node", "left")
        self.members = members.withColumn("component", F.coalesce("component", "node"))
        self.heads = (
            self.members.groupBy("component")
            .agg(min_doc_key)
            .select("component", "first.*")
        )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> dict:
        shingles = Shingles(batch, similarity)
        offsets = np.arange(len(batch) + 1) * similarity.bands
        return {
            "fingerprint": shingles.fingerprints(),
            "size": shingles.sizes,
            "buckets": arrays.to_lists(shingles.sketches().ravel(), offsets),
        }

    columns = {"fingerprint": "binary", "size": "bigint", "buckets": "array<bigint>"}
    return with_computed_columns(texts, F.col("text"), sketch_batch, columns).drop(
        "text"
    )


class _EdgeFinder:
    """Finds near-duplicate edges between distinct texts.

    Operates on bucket *memberships*: rows of ``bucket``, ``band``, ``node``, ``load`` and the
    ``component`` that the text is currently assigned to.
    """

    def __init__(
        self,
        texts: DataFrame,
        nodes: DataFrame,
        similarity: SimilarityConfig,
        tiling: TilingConfig,
    ) -> None:
        self._similarity = similarity
        self._tiling = tiling
        load = tiling.load(F.col("size")).alias("load")
        memberships = nodes.select(
            F.posexplode("buckets").alias("band", "bucket"), "node", load
        )
        shared_buckets = store(
            memberships.groupBy("bucket").count().filter("count > 1").select("bucket")
        ).rows
        memberships = store(
            lookup_join(memberships, shared_buckets, ["bucket"], "left_semi")
        ).rows
        self._seats = memberships.withColumn("component", F.col("node"))
        candidate_nodes = nodes.join(
            memberships.select("node").distinct(), "node", "left_semi"
        )
        # Deduplicate repeated rows before they are shuffled.
        texts = first_per_key(
            texts.filter("doc_id IS NOT NULL"), _DOC_KEY_COLUMNS, ["digest"]
        )
        self._texts = store(
            texts.join(candidate_nodes, _DOC_KEY_COLUMNS).select(
                "node", "text", "buckets"
            )
        ).rows

    def components(self) -> DataFrame:
        """Return ``node`` and ``component`` for every text connected to a lower-numbered node."""
        memberships = self._seats
        known = None
        previous_load = float("inf")
        while True:
            buckets, remaining_load = self._open_buckets(memberships)
            memberships = lookup_join(memberships, buckets, ["bucket"], "inner")
            if (
                not remaining_load
                or remaining_load > _EXTRA_PASS_THRESHOLD * previous_load
            ):
                return self._connect(known, self._all_tiles(memberships), self._texts)
            previous_load = remaining_load
            memberships = store(memberships).rows
            oversized = memberships.filter("minor_parts > 1")
            nodes = store(oversized.select("node").distinct()).rows
            texts = store(self._texts.join(nodes, "node", "left_semi")).rows
            known = self._connect(known, self._leader_tiles(oversized), texts)
            memberships = self._thinned(memberships, known, texts)

    def _open_buckets(self, memberships: DataFrame) -> tuple[DataFrame, int]:
        """Return the buckets spanning multiple components, and the load of the oversized ones.

        A bucket's ``major`` component is the one with the highest load; all others are minor. Only
        minor texts make a bucket oversized, since pairs within the major need no comparison.
        """
        members_hash = F.bit_xor(F.xxhash64("node")).alias("members")
        by_component = memberships.groupBy("bucket", "band", "component").agg(
            F.sum("load").alias("load"), F.min("node").alias("least"), members_hash
        )
        largest_component = F.max(F.struct("load", "component"))
        by_bucket = by_component.groupBy("bucket", "band").agg(
            largest_component["component"].alias("major"),
            self._tiling.parts(F.max("load")).alias("major_parts"),
            self._tiling.parts(F.sum("load") - F.max("load")).alias("minor_parts"),
            F.min_by("least", F.xxhash64("least", "bucket")).alias("leader"),
            F.bit_xor("members").alias("members"),
        )
        # Near duplicates collide in many bands, so keep only the first bucket per set of members.
        metadata = F.struct(
            "band", "bucket", "major", "major_parts", "minor_parts", "leader"
        )
        by_members = by_bucket.filter("minor_parts > 0").groupBy("members", "major")
        buckets = (
            by_members.agg(F.min(metadata).alias("facts"))
            .select("facts.*")
            .drop("band")
        )
        stored = store(
            buckets, crowd=F.expr("sum(if(minor_parts > 1, minor_parts, 0))")
        )
        return stored.rows, stored.figures["crowd"] or 0

    def _leader_tiles(self, memberships: DataFrame) -> DataFrame:
        """Build tiles that compare each bucket's leader against every part of that bucket."""
        num_parts = F.col("minor_parts") + F.col("major_parts")
        is_leader = F.col("node") == F.col("leader")
        assigned_part = F.array(F.pmod(F.xxhash64("node"), num_parts))
        part = F.explode(
            F.when(is_leader, F.sequence(F.lit(0), num_parts - 1)).otherwise(
                assigned_part
            )
        )
        exploded = memberships.withColumn("part", part).withColumn(
            "side", F.when(is_leader, 1).otherwise(2)
        )
        # Leaders differ per band, so earlier bands have not covered these pairs. Band 0 skips none.
        return exploded.withColumns(
            {"tile": F.xxhash64("bucket", "part"), "band": F.lit(0)}
        )

    def _all_tiles(self, memberships: DataFrame) -> DataFrame:
        """Build tiles pairing each minor part with itself (side 0) and its bucket's other parts."""
        is_minor = F.col("component") != F.col("major")
        node_hash = F.xxhash64("node")
        major_part = F.col("minor_parts") + F.pmod(node_hash, "major_parts")
        assigned_part = F.when(is_minor, F.pmod(node_hash, "minor_parts")).otherwise(
            major_part
        )
        num_tiles = F.col("minor_parts") + F.when(
            is_minor, F.col("major_parts")
        ).otherwise(0)
        fits_one_tile = F.expr("minor_parts = 1 AND major_parts = 1")
        exploded = memberships.withColumn(
            "own", F.when(fits_one_tile, 0).otherwise(assigned_part)
        ).withColumn(
            "other",
            F.explode(
                F.sequence(F.lit(0), F.when(fits_one_tile, 0).otherwise(num_tiles - 1))
            ),
        )
        return exploded.withColumns(
            {
                "tile": F.expr(
                    "xxhash64(bucket, least(own, other), greatest(own, other))"
                ),
                "side": F.expr(
                    "CASE WHEN own < other THEN 1 WHEN own > other THEN 2 ELSE 0 END"
                ),
            }
        )

    def _connect(
        self, known: DataFrame | None, tiles: DataFrame, texts: DataFrame
    ) -> DataFrame:
        """Compute connected components from the edges in ``tiles`` and the ``known`` components."""
        tiles = tiles.select("tile", "side", "band", "node", "component")
        tiles_with_text = tiles.join(texts, "node").repartition("tile")
        find_edges = partial(_find_tile_edges, similarity=self._similarity)
        sorted_tiles = tiles_with_text.sortWithinPartitions("tile", "side", "node")
        edges = store(
            map_batches(sorted_tiles, find_edges, "node bigint, component bigint")
        ).rows
        return connected_components(
            edges if known is None else edges.unionByName(known)
        )

    def _thinned(
        self, memberships: DataFrame, components: DataFrame, texts: DataFrame
    ) -> DataFrame:
        """Update components and prune oversized-bucket members that need no further comparison."""
        assignments = components.toDF("node", "joined")
        memberships = memberships.filter("minor_parts = 1 OR node <> leader").join(
            assignments, "node", "left"
        )
        memberships = memberships.withColumn("component", F.coalesce("joined", "node"))
        memberships = store(
            memberships.selectExpr(*self._seats.columns, "minor_parts > 1 AS crowded")
        ).rows
        oversized = memberships.filter("crowded")
        candidates = oversized.join(
            self._sharing_enough(oversized, texts), "node", "left_semi"
        )
        return store(
            memberships.filter("NOT crowded").unionByName(candidates).drop("crowded")
        ).rows

    def _sharing_enough(self, memberships: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the nodes with enough shingle overlap with other components in ``memberships``."""
        similarity = self._similarity

        def extract_shingles(batch: pa.Array) -> dict:
            batch_shingles = Shingles(batch, similarity)
            return {
                "shingles": arrays.to_lists(
                    batch_shingles.labelled.view(np.int64), batch_shingles.offsets
                )
            }

        texts = texts.join(memberships.select("node", "component").distinct(), "node")
        with_shingles = with_computed_columns(
            texts, F.col("text"), extract_shingles, {"shingles": "array<bigint>"}
        )
        with_shingles = store(
            with_shingles.select("node", "component", "shingles")
        ).rows
        shingles = with_shingles.selectExpr(
            "node",
            "component",
            "size(shingles) AS size",
            "explode(shingles) AS shingle",
        )
        by_shingle = shingles.groupBy("shingle").agg(
            F.expr("min(component) < max(component) AS shared")
        )
        shared_shingles = store(by_shingle.filter("shared").select("shingle")).rows
        overlaps = lookup_join(shingles, shared_shingles, ["shingle"], "left_semi")
        counts = overlaps.groupBy("node", "size").count()
        return counts.filter(F.col("count") >= similarity.least_share * F.col("size"))


def _find_tile_edges(batches: Batches, similarity: SimilarityConfig) -> Batches:
    for tile in rebatch_by_key(batches, "tile"):
        if candidates := list(_iter_candidates(tile)):
            shingles = Shingles(tile["text"], similarity)
            edges = list(
                shingles.spanning_links(tile["component"].to_numpy(), candidates)
            )
            if edges:
                yield pa.record_batch(list(np.array(edges).T), ["node", "component"])


def _iter_candidates(tile: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each text's index and later candidates, skipping pairs that match an earlier band."""
    sides = tile["side"].to_numpy()
    buckets = arrays.from_lists(tile["buckets"])[0].reshape(len(tile), -1)
    earlier_buckets = buckets[:, : tile["band"][0].as_py()]
    right_start = np.searchsorted(sides, 2)
    for text_idx in range(right_start):
        start = right_start if sides[text_idx] else text_idx + 1
        other_indices = start + np.flatnonzero(
            (earlier_buckets[start:] != earlier_buckets[text_idx]).all(axis=1)
        )
        if len(other_indices):
            yield text_idx, other_indices
