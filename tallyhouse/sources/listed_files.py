"""Read the CSV files listed in a DataFrame, at a cost linear in the number of files.

Files are read by explicit path in bounded batches. Filtering a folder scan instead would list the
folder again for every scan and serialize all the paths with every task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import anti_join
from tallyhouse.operators.ordered import SLICE_COLUMN, apply_sliced_window
from tallyhouse.runtime import (
    materialize,
    create_scratch_folder,
    setting,
    run_concurrently,
)
from tallyhouse.sources.csv_records import (
    WHOLE_FILE_BYTES,
    explode_file_records,
    escape_glob_paths,
    decode_file_uri,
    read_records,
    read_text,
)

FILES_AT_ONCE = 40_000
# Spark resolves a scan's paths mostly on one thread, so split them across concurrent scans.
_MAX_CONCURRENT_SCANS = 4
_MIN_FILES_PER_SCAN = 500
# With Spark's 4 MB default, each task would read only a few dozen small files and write another.
_OPEN_COST = "16k"


@dataclass(frozen=True)
class FileContents:
    """Scan results: records and digests for ``small`` files, digests only for ``large`` files."""

    small: DataFrame
    large: Sequence[DataFrame]

    def digests(self) -> DataFrame:
        """Return the ``digest`` for each ``file_path``. Empty files have no row or a null digest.

        A digest combines the file size with the sum of the hashes of its numbered lines. It is
        the same whether the file was read whole or in blocks.
        """
        small_digests_df = self.small.filter("position = 0 OR position IS NULL").select(
            "file_path", "digest"
        )
        return reduce(DataFrame.union, self.large, small_digests_df)

    def records(self, path_filter: Column, skipped: DataFrame) -> DataFrame:
        """Return records whose ``file_path`` matches ``path_filter`` and is not in ``skipped``."""

        def filter_files(df: DataFrame) -> DataFrame:
            return anti_join(
                df.filter(path_filter).drop("digest"), skipped, ["file_path"]
            )

        records_df = filter_files(self.small.filter("record IS NOT NULL"))
        if paths := [
            path
            for digests_df in self.large
            for (path,) in filter_files(digests_df).collect()
        ]:
            return records_df.unionByName(
                read_records(records_df.sparkSession, escape_glob_paths(paths))
            )
        return records_df


@contextmanager
def read_listed(listing_df: DataFrame) -> Iterator[FileContents]:
    """Read each ``file_path`` in a non-empty listing. Small files are opened only once.

    Within this context, Spark packs files into partitions mainly by size rather than by count.
    """
    spark, scan_results = listing_df.sparkSession, []
    path_iter = (
        path for (path,) in listing_df.select("file_path").toLocalIterator(True)
    )
    parallelism = str(spark.sparkContext.defaultParallelism)
    with (
        setting(spark, "spark.sql.files.openCostInBytes", _OPEN_COST),
        setting(
            spark,
            "spark.sql.sources.parallelPartitionDiscovery.parallelism",
            parallelism,
        ),
    ):
        while paths := escape_glob_paths(islice(path_iter, FILES_AT_ONCE)):
            num_scans = min(
                len(paths) // _MIN_FILES_PER_SCAN + 1, _MAX_CONCURRENT_SCANS
            )
            path_groups = (paths[offset::num_scans] for offset in range(num_scans))
            scan_results += run_concurrently(
                spark, *(partial(_scan, spark, group) for group in path_groups)
            )
        folders, large_digests = zip(*scan_results)
        yield FileContents(
            spark.read.parquet(*folders), [df for df in large_digests if df is not None]
        )


def _scan(spark: SparkSession, paths: list[str]) -> tuple[str, DataFrame | None]:
    """Stage small-file records and return their folder with the large-file digests, if any."""
    is_large = F.col("_metadata.file_size") > WHOLE_FILE_BYTES
    files_df = read_text(spark, paths, whole=True)
    folder = f"{create_scratch_folder(spark, 'records')}/rows"
    explode_file_records(
        files_df.filter(~is_large), digest=_compute_body_digest()
    ).write.parquet(folder)
    if not files_df.filter(is_large).rdd.getNumPartitions():
        return folder, None
    return (
        folder,
        materialize(
            _compute_digests_from_lines(read_text(spark, paths).filter(is_large))
        ).rows,
    )


def _compute_body_digest() -> Column:
    # Latin-1 preserves every byte; splitting as UTF-8 would make invalid bytes indistinguishable.
    text = F.decode(F.col("value").cast("binary"), "ISO-8859-1")
    # Strip the BOM and trailing newline to match Spark's line reader.
    lines = F.split(F.regexp_replace(text, r"\A\xEF\xBB\xBF|\n\z", ""), "\n")

    def hash_numbered_line(line: Column, index: Column) -> Column:
        return F.xxhash64(
            index.cast("bigint") + 1, F.xxhash64(F.encode(line, "ISO-8859-1"))
        )

    zero = F.lit(0).cast("decimal(38)")
    hash_sum = F.aggregate(
        F.transform(lines, hash_numbered_line), zero, lambda acc, x: acc + x
    )
    digest = F.concat_ws(":", "_metadata.file_size", hash_sum)
    return F.when(~F.col("value").isin("", "\ufeff"), digest)


def _compute_digests_from_lines(text: DataFrame) -> DataFrame:
    lines_df = text.selectExpr(
        "_metadata.file_path AS uri",
        "_metadata.file_size AS size",
        f"_metadata.file_block_start AS {SLICE_COLUMN}",
        "monotonically_increasing_id() AS line",
        "xxhash64(value) AS content",
    )
    numbered_df = apply_sliced_window(
        lines_df, ["uri"], ["line"], running={"number": F.lit(1)}
    )
    hash_sum_sql = "sum(CAST(xxhash64(number, content) AS decimal(28)))"
    digests_df = numbered_df.groupBy("uri").agg(
        F.expr(f"max(size) || ':' || {hash_sum_sql} AS digest")
    )
    return digests_df.select(decode_file_uri("uri").alias("file_path"), "digest")
