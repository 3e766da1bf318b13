"""Transactional Parquet tables under a single directory, with atomic multi-table commits.

Spark commits each write separately, but a load writes six tables. Each write therefore goes to a
new batch directory, and a job finishes by creating a small commit file that lists the batches of
each table. Readers use the latest commit file and never see uncommitted data from a failed job.
Data files are never modified or deleted, which also makes it safe to read a table while
overwriting it. Jobs may run concurrently as long as they write to different tables.
"""

from __future__ import annotations

import json
import re
import threading
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import reduce
from itertools import filterfalse, groupby
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import anti_join, semi_join
from tallyhouse.runtime import WriteResult, create_local_df, write_rows
from tallyhouse.schemas import COLUMNS, to_ddl
from tallyhouse.sources import files
from tallyhouse.sources.catalog import CatalogSchema

Transform = Callable[[DataFrame], DataFrame]

_EMPTY_COMMIT = '{"version": 0, "tables": {}, "notes": {}}'
_COMMIT_LOCK = threading.Lock()
_WRITE_NAME = re.compile("[0-9a-f]{32}")


class WriteConflictError(RuntimeError):
    """Concurrent jobs wrote to the same table. The later one did not commit and can be retried."""


@dataclass
class StoredTable:
    """A table's schema and batches (warehouse-relative directories or external URIs)."""

    columns: dict[str, str]
    batches: list[str] = field(default_factory=list)
    comment: str = ""


class Warehouse:
    """The tables under ``location``, also published to the catalog if ``schema`` is given."""

    def __init__(
        self, spark: SparkSession, location: str, schema: str | None = None
    ) -> None:
        self.spark = spark
        self.location = files.qualify_path(spark, location)
        self.catalog = CatalogSchema(spark, schema, self.location) if schema else None
        self._commits = f"{self.location}/_commits"
        self._version_seen = 0

    def with_last_schema(self) -> Warehouse:
        """Return a copy of this warehouse that publishes to its most recent catalog schema."""
        return Warehouse(self.spark, self.location, self.snapshot().notes.get("schema"))

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot at ``version`` (default: latest), isolated from later commits."""
        return Snapshot(self, self._commit_file(version))

    def table(self, name: str) -> DataFrame:
        """Read a table as of the latest commit."""
        return self.snapshot().table(name)

    @contextmanager
    def change(self) -> Iterator[Change]:
        """Open a transaction that commits atomically on exit, or is discarded on error."""
        base_commit = self._commit_file()
        txn = Change(self, base_commit)
        if self.catalog is not None:
            txn.notes["schema"] = self.catalog.name
        yield txn
        with _COMMIT_LOCK:
            self._commit(Snapshot(self, base_commit), txn)
            self.publish()

    def _commit(self, base: Snapshot, txn: Change) -> None:
        """Merge the changes ``txn`` made since ``base`` into the latest snapshot and commit."""
        if (txn.tables, txn.notes) == (base.tables, base.notes):
            return
        latest = self.snapshot()
        for before, after, merged in (
            (base.tables, txn.tables, latest.tables),
            (base.notes, txn.notes, latest.notes),
        ):
            for name in (name for name in after if after[name] != before.get(name)):
                if merged.get(name) != before.get(name):
                    raise WriteConflictError(
                        f"Another job has changed {name} in the meantime."
                    )
                merged[name] = after[name]
        latest.version += 1
        latest.appended, latest.edited = txn.appended, txn.edited
        files.create_text(
            self.spark, self._commits, _commit_name(latest.version), latest.as_json()
        )

    def publish(self) -> None:
        """Sync the catalog with the latest commit, skipping tables with external batches."""
        if self.catalog is None:
            return
        active_batches = []
        for name, table in self.snapshot().tables.items():
            if not any(map(_is_external_batch, table.batches)):
                self.catalog.register(name, table.columns, table.batches, table.comment)
                active_batches += table.batches
        self.catalog.switch_to(active_batches)

    def path(self, batch: str) -> str:
        """Return the full path of a batch."""
        return batch if _is_external_batch(batch) else f"{self.location}/{batch}"

    def unused_folders(self) -> list[str]:
        """List the unreferenced directories left by overwritten or uncommitted writes.

        They are safe to delete once no job is writing and all jobs and readers that started
        before the latest commit have finished.
        """
        tables = self.snapshot().tables.values()
        referenced = {
            "/".join(batch.split("/")[:2])
            for table in tables
            for batch in table.batches
        }
        return [
            self.path(f"{name}/{write_id}")
            for name in files.list_names(self.spark, self.location)
            for write_id in files.list_names(self.spark, self.path(name))
            if _WRITE_NAME.fullmatch(write_id)
            and f"{name}/{write_id}" not in referenced
        ]

    def _commit_file(self, version: int | None = None) -> str:
        version = self._latest_version() if version is None else version
        if not version:
            return _EMPTY_COMMIT
        return files.read_text(self.spark, f"{self._commits}/{_commit_name(version)}")

    def _latest_version(self) -> int:
        """Binary-search the consecutive versions for the latest, avoiding a directory listing."""
        version = self._version_seen
        step = 1
        doubling = True
        while step:
            if files.exists(
                self.spark, f"{self._commits}/{_commit_name(version + step)}"
            ):
                version += step
            else:
                doubling = False
            step = step * 2 if doubling else step // 2
        self._version_seen = version
        return version


class Snapshot:
    """A consistent view of all tables and the job metadata (``notes``) committed with them.

    For the commit that produced this snapshot, ``appended`` maps each table to its newly appended
    batches, and ``edited`` names the tables in which existing rows were updated or deleted.
    """

    def __init__(self, warehouse: Warehouse, commit_json: str) -> None:
        commit = json.loads(commit_json)
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.version: int = commit["version"]
        self.tables = {
            name: StoredTable(**table) for name, table in commit["tables"].items()
        }
        self.notes: dict[str, Any] = commit["notes"]
        self.appended: dict[str, list[str]] = commit.get("appended", {})
        self.edited: set[str] = set(commit.get("edited", []))

    def table(self, name: str) -> DataFrame:
        """Read a table by name. A declared table that does not exist yet is read as empty."""
        if name in self.tables:
            return self.read(name, self.tables[name].batches)
        if name in COLUMNS:
            return create_local_df(self.spark, [], COLUMNS[name])
        raise LookupError(f"There is no table {name} in {self.warehouse.location}.")

    def read(self, name: str, batches: Sequence[str], *extra_exprs: str) -> DataFrame:
        """Read the given batches of a table, optionally selecting extra SQL expressions."""
        columns = self.tables[name].columns
        if not batches:
            return create_local_df(self.spark, [], columns)
        # Scan external batches separately because they may use partition directories.
        scans = (
            self.spark.read.schema(to_ddl(columns))
            .parquet(*map(self.warehouse.path, group))
            .selectExpr(*(f"`{column}`" for column in columns), *extra_exprs)
            for _, group in groupby(
                sorted(batches, key=_is_external_batch), key=_is_external_batch
            )
        )
        return reduce(DataFrame.union, scans)

    def batches(self, name: str) -> list[str]:
        """Return a table's batches, or an empty list if it is empty or does not exist."""
        return self.tables[name].batches if name in self.tables else []

    def with_files(self, name: str, batches: Sequence[str] | None = None) -> DataFrame:
        """Read a non-empty table with ``_folder``, ``_file`` and ``_bytes`` metadata columns."""
        return self.read(
            name,
            batches or self.batches(name),
            "substring_index(_metadata.file_path, '/' || _metadata.file_name, 1) AS _folder",
            "_metadata.file_name AS _file",
            "_metadata.file_size AS _bytes",
        )

    def batch_at(self, name: str, folder: str) -> str:
        """Resolve a ``_folder`` value from :meth:`with_files` to its batch."""
        folder = unquote(folder)
        batch_by_path = {
            self.warehouse.path(batch): batch for batch in self.batches(name)
        }
        if folder in batch_by_path:
            return batch_by_path[folder]
        # An external batch may also be an ancestor of the directory, or a single file in it.
        return next(
            batch
            for path, batch in batch_by_path.items()
            if folder.startswith(f"{path}/") or folder == path.rpartition("/")[0]
        )

    def as_json(self) -> str:
        """Serialize this snapshot as the JSON content of a commit file."""
        tables = {name: asdict(table) for name, table in self.tables.items()}
        commit = {"version": self.version, "tables": tables, "notes": self.notes}
        return json.dumps(
            {**commit, "appended": self.appended, "edited": sorted(self.edited)}
        )


class Change(Snapshot):
    """A pending snapshot that reads its own writes. Different tables may be written in parallel."""

    def __init__(self, warehouse: Warehouse, commit_json: str) -> None:
        super().__init__(warehouse, commit_json)
        self.appended, self.edited = {}, set()

    def create(
        self, name: str, like: DataFrame | None = None, comment: str = ""
    ) -> StoredTable:
        """Create a table if it does not exist, using its declared schema or that of ``like``."""
        if name not in self.tables:
            columns = dict(COLUMNS[name] if name in COLUMNS else like.dtypes)
            self.tables[name] = StoredTable(columns, comment=comment)
        return self.tables[name]

    def link(self, name: str, paths: Sequence[str]) -> None:
        """Add external Parquet data to a declared table without copying it."""
        self.create(name)
        self._add(name, [files.qualify_path(self.spark, path) for path in paths])

    def _add(self, name: str, batches: Collection[str]) -> None:
        self.tables[name].batches.extend(batches)
        self.appended.setdefault(name, []).extend(batches)

    def append(self, name: str, df: DataFrame, **metrics: Column) -> WriteResult:
        """Append rows to a table, creating it if needed, and return the write result."""
        result, batches = self._write(name, df, metrics)
        self._add(name, batches)
        return result

    def append_parts(self, name: str, df: DataFrame, partition: Column) -> None:
        """Append rows to a table, writing one batch per ``partition`` value."""
        self.create(name, df)
        self._add(name, self._write_parts(name, df, partition).values())

    def truncate(self, *names: str) -> None:
        """Truncate the given tables, ignoring any that do not exist."""
        for name in filter(self.batches, names):
            self.tables[name].batches.clear()
            self.edited.add(name)

    def replace(self, name: str, df: DataFrame) -> WriteResult:
        """Overwrite a table with ``df``."""
        self.truncate(name)
        result, batches = self._write(name, df, {})
        self.tables[name].batches.extend(batches)
        self.edited.add(name)
        return result

    def _write(
        self, name: str, df: DataFrame, metrics: Mapping[str, Column]
    ) -> tuple[WriteResult, list[str]]:
        self.create(name, df)
        batch = f"{name}/{uuid.uuid4().hex}"
        result = write_rows(
            self._typed(name, df), self.warehouse.path(batch), **metrics
        )
        return result, [batch] if result.count else []

    def _typed(self, name: str, df: DataFrame, *extra_exprs: str) -> DataFrame:
        columns = self.tables[name].columns.items()
        cast_exprs = (
            f"CAST(`{column}` AS {dtype}) AS `{column}`" for column, dtype in columns
        )
        return df.selectExpr(*cast_exprs, *extra_exprs)

    def append_routed(
        self,
        df: DataFrame,
        destination: Column,
        columns_by_table: Mapping[str, Sequence[str]],
    ) -> None:
        """Append each row to the table named by ``destination``, in a single pass.

        ``columns_by_table`` maps each possible target table to its columns.
        """
        batches = self._write_parts(next(iter(columns_by_table)), df, destination)
        for name, columns in columns_by_table.items():
            self.create(name, df.select(*columns))
            if name in batches:
                self._add(name, [batches[name]])

    def replace_batches(
        self, name: str, batches: Collection[str], df: DataFrame, partition: Column
    ) -> None:
        """Replace ``batches`` with ``df``, writing one batch per ``partition`` value."""
        self.create(name, df).batches.extend(
            self._write_parts(name, df, partition).values()
        )
        self._retire(name, batches)

    def _write_parts(
        self, name: str, df: DataFrame, partition: Column
    ) -> dict[str, str]:
        root = f"{name}/{uuid.uuid4().hex}"
        df.withColumn("part", partition).write.partitionBy("part").parquet(
            self.warehouse.path(root)
        )
        folders = files.list_names(self.spark, self.warehouse.path(root))
        return {folder.removeprefix("part="): f"{root}/{folder}" for folder in folders}

    def rewrite(self, name: str, row_filter: Transform, transform: Transform) -> int:
        """Apply ``transform`` to only the batches that contain rows selected by ``row_filter``.

        Both functions must preserve the ``_folder`` column. Returns the number of selected rows.
        """
        if not self.batches(name):
            return 0
        match_counts = dict(
            row_filter(self.with_files(name)).groupBy("_folder").count().collect()
        )
        self.rewrite_folders(name, match_counts, transform)
        return sum(match_counts.values())

    def rewrite_folders(
        self, name: str, folders: Collection[str], transform: Transform
    ) -> None:
        """Rewrite the batches at ``folders`` with ``transform``, which must preserve ``_folder``.

        Batches are not merged, so any partitioning by month or by key is preserved.
        """
        if not (
            affected_batches := sorted(
                {self.batch_at(name, folder) for folder in folders}
            )
        ):
            return
        transformed_df = transform(
            self.with_files(name, affected_batches).drop("_file", "_bytes")
        )
        df = self._typed(name, transformed_df, "hex(xxhash64(_folder)) AS part")
        if len(affected_batches) > 1:
            df = df.hint("rebalance", "part")
        self.replace_batches(name, affected_batches, df, F.col("part"))
        self.edited.add(name)

    def gather_small_batches(self, name: str, target_bytes: int) -> None:
        """Compact managed batches smaller than ``target_bytes`` into batches of about that size."""
        bins, total_bytes = defaultdict(list), 0
        for batch in filterfalse(_is_external_batch, self.batches(name)):
            if (
                size := files.size(self.spark, self.warehouse.path(batch))
            ) < target_bytes:
                bins[total_bytes // (2 * target_bytes)].append(batch)
                total_bytes += size
        for group in (group for group in bins.values() if len(group) > 1):
            self.replace_batches(
                name, group, self.read(name, group).hint("rebalance"), F.lit(0)
            )

    def _retire(self, name: str, batches: Collection[str]) -> None:
        self.tables[name].batches = [
            batch for batch in self.batches(name) if batch not in batches
        ]

    def delete_where(self, name: str, condition: Column) -> int:
        """Delete the rows where ``condition`` is true and return the number deleted."""
        return self.rewrite(
            name,
            lambda df: df.filter(condition),
            lambda df: df.filter(~condition.eqNullSafe(True)),
        )

    def delete_matching(
        self,
        name: str,
        keys_df: DataFrame,
        keys: Sequence[str],
        *,
        nulls_match: bool = False,
    ) -> int:
        """Delete the rows whose key appears in ``keys_df`` and return the number deleted."""
        return self.rewrite(
            name,
            lambda df: semi_join(
                df.select(*keys, "_folder"), keys_df, keys, nulls_match=nulls_match
            ),
            lambda df: anti_join(df, keys_df, keys, nulls_match=nulls_match),
        )


def _commit_name(version: int) -> str:
    return f"{version:012}.json"


def _is_external_batch(batch: str) -> bool:
    return ":" in batch
