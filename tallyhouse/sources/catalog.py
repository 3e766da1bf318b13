"""Publish warehouse tables to the Spark catalog so SQL users can query them by name."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schemas import to_ddl


class CatalogSchema:
    """A catalog schema that mirrors the committed state of a warehouse.

    Each table is a typed Parquet table ``<name>_batches``, partitioned by batch. It is queried
    through the view ``<name>``, which filters to the batches in the single-row view
    ``live_batches``. Altering ``live_batches`` atomically switches all tables to a new commit. The
    batch list is constant-folded at planning time, so partition pruning skips all other batches.
    """

    def __init__(self, spark: SparkSession, name: str, location: str) -> None:
        self.spark = spark
        self.name = name
        self._location = location
        self._registered: dict[str, set[str]] = {}
        self._live = self.qualify("live_batches")
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{name}` LOCATION {_quote(location)}")
        if unquote(spark.catalog.getDatabase(name).locationUri) != location:
            raise ValueError(
                f"The schema {name} belongs to a location other than {location}."
            )
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS {self._live} AS {_build_batch_list_sql([])}"
        )

    def qualify(self, name: str) -> str:
        """Return the schema-qualified name of a table or view."""
        return f"`{self.name}`.`{name}`"

    def table(self, name: str) -> DataFrame:
        """Read a table or view through the catalog."""
        return self.spark.table(self.qualify(name))

    def register(
        self, name: str, columns: dict[str, str], batches: Sequence[str], comment: str
    ) -> None:
        """Create the table if needed and add its batch partitions without making them visible."""
        backing_table = self.qualify(f"{name}_batches")
        if name not in self._registered:
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {backing_table} ({to_ddl(columns)}, batch string) USING parquet "
                f"PARTITIONED BY (batch) LOCATION {self._folder(name)}"
            )
            self.spark.sql(
                f"CREATE VIEW IF NOT EXISTS {self.qualify(name)} COMMENT {_quote(comment)} AS "
                f"SELECT * EXCEPT (batch) FROM {backing_table} "
                f"WHERE array_contains((SELECT batches FROM {self._live}), batch)"
            )
            self._registered[name] = set()
        partitions = [
            f"PARTITION (batch = {_quote(batch)}) LOCATION {self._folder(batch)}"
            for batch in batches
            if batch not in self._registered[name]
        ]
        if partitions:
            self.spark.sql(
                f"ALTER TABLE {backing_table} ADD IF NOT EXISTS {' '.join(partitions)}"
            )
            self._registered[name].update(batches)

    def switch_to(self, batches: Sequence[str]) -> None:
        """Atomically replace the set of visible batches across all tables."""
        self.spark.sql(f"ALTER VIEW {self._live} AS {_build_batch_list_sql(batches)}")

    def create_view(self, name: str, query: str, comment: str) -> None:
        """Create or replace a view. Its query is re-evaluated on every read."""
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualify(name)} COMMENT {_quote(comment)} AS {query}"
        )

    def _folder(self, relative_path: str) -> str:
        return _quote(f"{self._location}/{relative_path}")


def _build_batch_list_sql(batches: Sequence[str]) -> str:
    return f"SELECT CAST(array({', '.join(map(_quote, batches))}) AS array<string>) AS batches"


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
