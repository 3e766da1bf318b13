"""Keyed state store whose update cost is proportional to the number of changed rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.dedupe import first_per_key
from tallyhouse.operators.joins import join_on
from tallyhouse.runtime import WriteResult, materialize
from tallyhouse.sources.warehouse import Change, Snapshot, Warehouse

_NUM_BUCKETS = 512


@dataclass(frozen=True)
class KeyedState:
    """A merge-on-read state table that appends changed rows as new versions of their ``keys``.

    Compaction drops old versions whenever the row count doubles, so amortized write amplification
    is constant. Rows are sorted by a hash bucket of their key, which lets lookups for a small
    micro-batch skip most of the table.
    """

    name: str
    keys: Sequence[str]

    @property
    def table(self) -> str:
        """The name of the warehouse table that stores the row versions."""
        return f"{self.name}_versions"

    @property
    def bucket(self) -> Column:
        """The expression that computes the hash bucket of a row's key."""
        return F.pmod(F.xxhash64(*self.keys), F.lit(_NUM_BUCKETS)).cast("int")

    def read(
        self, snapshot: Snapshot, buckets: Sequence[int] | None = None
    ) -> DataFrame:
        """Return the latest row for each key, optionally restricted to ``buckets``."""
        return self._latest(self._versions(snapshot, buckets))

    def changes(self, df: DataFrame) -> WriteResult:
        """Materialize incoming changes and collect their hash buckets as the ``buckets`` metric."""
        return materialize(df, buckets=F.collect_set(self.bucket))

    def before(self, snapshot: Snapshot, changes: WriteResult) -> DataFrame:
        """Look up the current state of the keys in the result of :meth:`changes`."""
        versions = self._versions(snapshot, changes.figures["buckets"])
        matched_df = join_on(
            versions, changes.rows, self.keys, "left_semi", nulls_match=True
        )
        return self._latest(matched_df)

    def put(self, txn: Change, df: DataFrame) -> None:
        """Upsert ``df``, which must contain at most one row per key."""
        version, compacted_count, row_count = txn.notes.get(self.table, (0, 0, 0))
        row_count += txn.append(self.table, self._stamped(df, version)).count
        if not compacted_count:
            compacted_count = row_count
        elif row_count >= 2 * compacted_count:
            latest_df = self._stamped(self.read(txn), version)
            compacted_count = row_count = txn.replace(self.table, latest_df).count
        txn.notes[self.table] = [version + 1, compacted_count, row_count]

    def publish(self, warehouse: Warehouse, comment: str) -> None:
        """Create a view of the latest rows under the state's name, if a catalog is configured."""
        if warehouse.catalog is not None:
            rank = f"row_number() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY _version DESC)"
            subquery = (
                f"SELECT *, {rank} AS _age FROM {warehouse.catalog.qualify(self.table)}"
            )
            query = f"SELECT * EXCEPT (_bucket, _version, _age) FROM ({subquery}) WHERE _age = 1"
            warehouse.catalog.create_view(self.name, query, comment)

    def _versions(self, snapshot: Snapshot, buckets: Sequence[int] | None) -> DataFrame:
        versions = snapshot.table(self.table)
        return (
            versions
            if buckets is None
            else versions.filter(F.col("_bucket").isin(buckets))
        )

    def _latest(self, versions: DataFrame) -> DataFrame:
        return first_per_key(versions, self.keys, [F.desc("_version")]).drop(
            "_bucket", "_version"
        )

    def _stamped(self, df: DataFrame, version: int) -> DataFrame:
        versioned_df = df.withColumns(
            {"_bucket": self.bucket, "_version": F.expr(f"{version}L")}
        )
        return versioned_df.hint("rebalance", "_bucket").sortWithinPartitions("_bucket")
