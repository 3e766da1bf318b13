"""Split CSV files into records, each paired with the header of its source file.

Spark's CSV reader applies one header to all files by position, cannot distinguish missing fields
from empty ones, and reads each multiline file in a single task. Input files have varying headers
and are validated by field count, so they are parsed with string functions instead.

The same grammar applies regardless of file size. A quote opens a quoted field only if it is the
field's first character and a later quote closes it. Other quotes are literal: ``Monitor 27"``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.runtime import materialize

# Files up to this size are read whole by one task. Larger files are read in parallel blocks.
WHOLE_FILE_BYTES = 16 * 1024 * 1024

_OPEN_QUOTED_FIELD = r'"(?:[^"]++|"")*+'
_FIELD = rf'(?:{_OPEN_QUOTED_FIELD}")?+(?:[^,\r\n]++|\r(?!\n|\z))*+'
# The first alternative is only a fast path for the common case of a line without quotes.
_RECORD = rf'[^"\r\n]*+(?=\r?\n)|{_FIELD}(?:,{_FIELD})*+'
_ENDS_IN_QUOTES = (
    rf'\A(?:(?:{_OPEN_QUOTED_FIELD}"|(?!"))[^,]*+,)*+{_OPEN_QUOTED_FIELD}\z'
)
_NON_EMPTY_LINE = r"text NOT IN ('', '\r')"

_MODIFIED_MICROS = "unix_micros(_metadata.file_modification_time)"
_ARRIVED_AT_EXPR = f"timestampadd(MICROSECOND, {_MODIFIED_MICROS}, TIMESTAMP_NTZ '1970-01-01') AS arrived_at"


def split_records(content: Column | str) -> Column:
    """Split file content into records, header first, dropping BOM, line endings and empty lines."""
    text = F.regexp_replace(content, r"\A\x{FEFF}", "")
    return F.array_remove(
        F.regexp_extract_all(text, F.lit(rf"({_RECORD})\r?(?:\n|\z)"), 1), ""
    )


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.when(record.contains('"'), quote_aware_fields).otherwise(
        F.split(record, ",")
    )


def unquote(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape its doubled quotes."""
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def parse_header_names(record: Column) -> Column:
    """Parse a header record into trimmed column names."""
    return F.transform(
        split_fields(record), lambda name: F.btrim(unquote(name), F.lit(" \t\r\n"))
    )


def decode_file_uri(uri_col: str) -> Column:
    """Decode a percent-encoded file URI, preserving literal plus signs."""
    return F.expr(f"url_decode(replace({uri_col}, '+', '%2B'))")


def escape_glob_paths(paths: Iterable[str]) -> list[str]:
    """Escape glob metacharacters so each path is matched literally."""
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]


def read_text(
    spark: SparkSession, location: str | list[str], whole: bool = False
) -> DataFrame:
    """Read text files recursively, with one row per line, or per file if ``whole`` is set."""
    return spark.read.text(location, whole, lineSep="\n", recursiveFileLookup=True)


def read_records(
    spark: SparkSession,
    location: str | list[str],
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read the data records of all files at or under one or more paths.

    Columns: ``file_path``, ``position`` (increasing within a file), ``arrived_at`` (file
    modification time in UTC), ``header`` and ``record``.
    """
    # File size predicates are evaluated against the listing, without opening the files.
    is_large = F.col("_metadata.file_size") > whole_file_bytes
    files_df = read_text(spark, location, whole=True)
    records_df = explode_file_records(files_df.filter(~is_large)).filter(
        "record IS NOT NULL"
    )
    if not files_df.filter(is_large).rdd.getNumPartitions():
        return records_df
    lines_df = read_text(spark, location).filter(is_large)
    return records_df.unionByName(_parse_split_files(lines_df))


def explode_file_records(files_df: DataFrame, **per_file_cols: Column) -> DataFrame:
    """Explode whole files into one row per record, evaluating ``per_file_cols`` once per file.

    A file without data records produces one row with null ``position`` and ``record``.
    """
    path = decode_file_uri("_metadata.file_path").alias("file_path")
    extra_cols = (column.alias(name) for name, column in per_file_cols.items())
    return (
        files_df.select(
            path,
            F.expr(_ARRIVED_AT_EXPR),
            split_records("value").alias("records"),
            *extra_cols,
        )
        .withColumn("header", parse_header_names(F.get("records", 0)))
        .selectExpr(
            "*",
            "posexplode_outer(slice(records, 2, size(records))) AS (position, record)",
        )
        .withColumn("position", F.col("position").cast("bigint"))
        .select(
            "file_path", "position", "arrived_at", "header", "record", *per_file_cols
        )
    )


def _parse_split_files(text_df: DataFrame) -> DataFrame:
    """Assemble records from the lines of files read in parallel blocks.

    Most blocks contain only single-line records and are not shuffled.
    """
    lines_df = materialize(_add_quote_transitions(text_df)).rows
    block_summary = materialize(
        _summarize_blocks(lines_df), tangled=F.bool_or("tangled")
    )
    annotated_df = lookup_join(
        lines_df, block_summary.rows.drop("first"), ["file", "block"]
    )
    annotated_df = annotated_df.withColumn("position", F.expr("line + shift"))
    records_df = annotated_df.filter("NOT tangled").select(
        "file", "position", "arrived_at", "text"
    )
    candidates_df = block_summary.rows.filter("NOT tangled").selectExpr(
        "file", "first.*"
    )
    if block_summary.figures["tangled"]:
        merged_df = _merge_multiline_records(annotated_df.filter("tangled"))
        records_df = records_df.union(merged_df)
        candidates_df = candidates_df.union(merged_df.drop("arrived_at"))

    first_records_df = (
        candidates_df.filter(_NON_EMPTY_LINE)
        .groupBy("file")
        .agg(F.expr("min((position, text)) AS first"))
    )
    headers_df = first_records_df.select(
        "file",
        decode_file_uri("file").alias("file_path"),
        F.col("first.position").alias("header_position"),
        parse_header_names(_strip_carriage_return("first.text")).alias("header"),
    )
    with_headers_df = lookup_join(
        records_df.filter(_NON_EMPTY_LINE),
        materialize(headers_df).rows,
        ["file"],
        weighed_on=lines_df,
    )
    return with_headers_df.filter("position > header_position").select(
        "file_path",
        "position",
        "arrived_at",
        "header",
        _strip_carriage_return("text").alias("record"),
    )


def _strip_carriage_return(column: str) -> Column:
    return F.expr(
        rf"if(endswith({column}, '\r'), left({column}, length({column}) - 1), {column})"
    )


def _add_quote_transitions(text_df: DataFrame) -> DataFrame:
    """Compute whether each line ends inside quotes, for both possible start states.

    ``if_outside`` and ``if_inside`` hold the end state for a line that starts outside or inside
    quotes, respectively. Only a line with an ``unpaired`` quote can change the state.
    """
    line = F.col("value")
    has_unpaired_quote = line.contains('"') & F.replace(line, F.lit('""')).contains('"')
    return text_df.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        F.expr(_ARRIVED_AT_EXPR),
        line.alias("text"),
        has_unpaired_quote.alias("unpaired"),
        (has_unpaired_quote & line.rlike(_ENDS_IN_QUOTES)).alias("if_outside"),
        (~has_unpaired_quote | F.concat(F.lit('"'), line).rlike(_ENDS_IN_QUOTES)).alias(
            "if_inside"
        ),
    )


def _add_quote_state(
    transitions_df: DataFrame, window: WindowSpec, initial_state: Column
) -> DataFrame:
    """Add flags for whether each line or block starts and ends inside quotes.

    Each transition preserves, toggles or sets the state. The current state is therefore the last
    value set, inverted once for each subsequent toggle.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_flipped = (
        F.count_if(F.expr("if_outside AND NOT if_inside")).over(running_window) % 2 == 1
    )
    last_set_state = F.last(
        F.expr("if(if_outside = if_inside, if_inside <> flipped, NULL)"), True
    )
    return (
        transitions_df.withColumn("flipped", is_flipped)
        .withColumn(
            "ends_inside",
            F.coalesce(last_set_state.over(running_window), initial_state)
            != F.col("flipped"),
        )
        .withColumn(
            "starts_inside",
            F.coalesce(F.lag("ends_inside").over(window), initial_state),
        )
    )


def _summarize_blocks(lines_df: DataFrame) -> DataFrame:
    """Compute each block's initial quote state, ``first`` non-empty line and ``tangled`` flag.

    ``tangled`` marks blocks that contain part of a multiline record. Each block is reduced to its
    end state for both start states, and only that transition is propagated across blocks.
    """
    blocks_df = lines_df.groupBy("file", "block").agg(
        F.expr(
            "max(if(if_outside = if_inside, (line, if_inside AS state), NULL)) AS last_set"
        ),
        F.expr("collect_list(if(if_outside AND NOT if_inside, line, NULL)) AS flips"),
        F.expr("max(if(unpaired, line, NULL)) AS last_quote"),
        F.expr("bool_or(if_outside) AS opens"),
        F.expr(f"min(if({_NON_EMPTY_LINE}, (line, text), NULL)) AS first"),
        # A block of n bytes has at most n + 1 lines, so shifted line IDs increase across blocks.
        F.expr("2 * block - min(line) AS shift"),
    )
    is_flipped_sql = (
        "size(filter(flips, at -> at > coalesce(last_set.line, -1))) % 2 = 1"
    )
    transitions_df = blocks_df.selectExpr(
        *("file", "block", "opens", "shift", "last_quote + shift AS last_quote"),
        "(first.line + shift AS position, first.text) AS first",
        f"coalesce(last_set.state, false) <> ({is_flipped_sql}) AS if_outside",
        f"coalesce(last_set.state, true) <> ({is_flipped_sql}) AS if_inside",
    )
    file_window = Window.partitionBy("file")
    return (
        _add_quote_state(transitions_df, file_window.orderBy("block"), F.lit(False))
        .withColumn("last_quote", F.max("last_quote").over(file_window))
        .withColumn(
            "tangled", F.expr("opens OR (starts_inside AND 2 * block <= last_quote)")
        )
        .select(
            "file", "block", "shift", "tangled", "starts_inside", "last_quote", "first"
        )
    )


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Merge lines into records. Only records that span a block boundary are shuffled twice."""
    block_window = Window.partitionBy("file", "block").orderBy("position")
    # A field still open after the file's last unpaired quote is treated as unquoted.
    is_continuation = F.expr("starts_inside AND position <= last_quote")
    record_start = F.max(F.when(~is_continuation, F.col("position"))).over(block_window)
    merge_aggs = (
        F.min("position").alias("position"),
        F.min("arrived_at").alias("arrived_at"),
        F.expr(r"listagg(text, '\n') WITHIN GROUP (ORDER BY position) AS text"),
    )
    parts_df = materialize(
        _add_quote_state(lines_df, block_window, F.col("starts_inside"))
        .withColumn("start", record_start)
        .groupBy("file", "block", "start")
        .agg(
            *merge_aggs,
            F.expr("bool_and(ends_inside AND position < last_quote) AS unfinished"),
        )
    ).rows
    spans_blocks = F.expr("start IS NULL OR unfinished")
    forward_filled_start = F.max("start").over(
        Window.partitionBy("file").orderBy("position")
    )
    starts_df = parts_df.filter(spans_blocks).select(
        "file", "position", forward_filled_start.alias("start")
    )
    fragments_df = (
        parts_df.filter(spans_blocks)
        .drop("start")
        .join(starts_df, ["file", "position"])
    )
    cross_block_df = materialize(
        fragments_df.groupBy("file", "start").agg(*merge_aggs).drop("start")
    ).rows
    return (
        parts_df.filter(~spans_blocks)
        .select(*cross_block_df.columns)
        .union(cross_block_df)
    )
