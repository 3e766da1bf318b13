"""Fuzzy matching of strings within edit distance 1, without pairwise comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Text outside the segment containing the wildcard is hashed once per segment, not once per
# position, which keeps long strings cheap to process.
_SEGMENT_LENGTH = 64


def find_single_edit_links(
    df: DataFrame, id_col: str, text_col: str, blocking_keys: Sequence[str]
) -> DataFrame:
    """Return edges that connect ids exactly when a chain of single edits links their strings.

    An edit inserts, deletes or replaces one code point. Only rows with equal ``blocking_keys``
    are linked, and ``df`` must contain each non-empty string once per block.

    Each string generates the patterns in which a wildcard replaces one character or is inserted
    at one position. Two strings are one edit apart exactly when they share a pattern, so it is
    enough to link the ids that share a pattern to their minimum id. A pattern matches at most one
    string per character of the alphabet, regardless of block size, and is shuffled as a 128-bit
    hash.
    """
    block_keys_sql = ", ".join(f"`{column}`" for column in blocking_keys)
    segments = (
        df.selectExpr(
            f"`{id_col}` AS node",
            f"`{text_col}` AS text",
            f"struct({block_keys_sql}) AS place",
            "explode(array(0, 1)) AS inserted",
        )
        .selectExpr(
            "*",
            f"explode(sequence(0, length(text) + inserted - 1, {_SEGMENT_LENGTH})) AS start",
        )
        .selectExpr(
            "node",
            "inserted",
            f"substr(text, start + 1, {_SEGMENT_LENGTH} - inserted) AS stretch",
            "sha2(to_json(named_struct('place', place, 'before', left(text, start), "
            f"'after', substr(text, start + 1 + {_SEGMENT_LENGTH} - inserted))), 256) AS surroundings",
        )
    )
    pattern_sql = (
        "surroundings, gap, left(stretch, gap), substr(stretch, gap + 2 - inserted)"
    )
    pattern_hashes = segments.selectExpr(
        "*", "explode(sequence(0, length(stretch) + inserted - 1)) AS gap"
    ).selectExpr(
        "node",
        f"xxhash64(1, {pattern_sql}) AS upper",
        f"xxhash64(2, {pattern_sql}) AS lower",
    )
    min_id = F.min("node").over(Window.partitionBy("upper", "lower"))
    return pattern_hashes.select("node", min_id.alias("other")).filter("node <> other")
