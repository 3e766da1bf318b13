"""Skew-tolerant equi-joins.

A side is broadcast only if its size is within the session's broadcast threshold, which avoids the
shuffle entirely. Otherwise, each hot key is salted across several tasks and the matching rows on
the other side are replicated for each salt value. Adaptive query execution (AQE) cannot be relied
on for this: it does not split a skewed join whose other side is an aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import (
    get_broadcast_threshold,
    fits_broadcast,
    compute_salt_factors,
    compute_join_salt_factors,
    assign_salt,
)

# Size of one Bloom filter row: a word index and a 64-bit word.
_FILTER_ROW_BYTES = 16


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Perform an inner or left-sided join on shared column names, without skew handling."""
    if not nulls_match:
        return left.join(right, list(keys), how)
    aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    joined = left.join(right.withColumnsRenamed(aliases), F.expr(condition), how)
    return joined.drop(*aliases.values())


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    weighed_on: DataFrame | None = None,
) -> DataFrame:
    """Join a potentially skewed ``df`` to a ``lookup`` table with unique join keys.

    Pass ``weighed_on`` to measure key skew on a DataFrame that is cheaper to read than ``df``.
    """
    source = df if weighed_on is None else weighed_on
    if fits_broadcast(lookup):
        lookup = F.broadcast(lookup)
    elif (salt_factor := compute_salt_factors(source, keys)) is not None:
        df, lookup = _add_salt(df, lookup, salt_factor, "_piece")
        keys = [*keys, "_piece"]
    return join_on(df, lookup, keys, how, nulls_match=nulls_match).drop("_piece")


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    nulls_match: bool = False,
    weighed_on: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Perform an inner join that handles key skew on either or both sides.

    Spark cannot estimate the size of a side that is itself a join result. In that case, pass the
    pre-join inputs as ``weighed_on``. They must have the same keys and rows at least as wide.
    """
    left_source, right_source = weighed_on or (left, right)
    salt_cols = []
    if fits_broadcast(right_source):
        right = F.broadcast(right)
    elif fits_broadcast(left_source):
        left = F.broadcast(left)
    else:
        left_salt_factor, right_salt_factor = compute_join_salt_factors(
            left_source, right_source, keys
        )
        if left_salt_factor is not None:
            left, right = _add_salt(left, right, left_salt_factor, "_piece")
            salt_cols.append("_piece")
        if right_salt_factor is not None:
            right, left = _add_salt(right, left, right_salt_factor, "_other_piece")
            salt_cols.append("_other_piece")
    return join_on(left, right, [*keys, *salt_cols], nulls_match=nulls_match).drop(
        *salt_cols
    )


def semi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    nulls_match: bool = False,
    most_match: bool = False,
) -> DataFrame:
    """Return the rows of ``left`` whose key occurs in ``right``, without join fan-out.

    If neither the keys nor ``left`` can be broadcast, a Bloom filter drops most unmatched rows
    before the shuffle. Set ``most_match`` when few rows are unmatched, to prefilter the keys of
    ``right`` instead.
    """
    right_keys = prune_by_keys(right, left, keys).select(*keys)
    distinct_keys = right_keys.distinct()
    if not fits_broadcast(distinct_keys) and not fits_broadcast(left):
        if most_match:
            distinct_keys = bloom_prefilter(right_keys, left, keys).distinct()
        else:
            left = bloom_prefilter(left, right, keys)
    return lookup_join(
        left, distinct_keys, keys, "left_semi", nulls_match=nulls_match
    ).select(*left.columns)


def bloom_prefilter(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``left`` with a Bloom filter of the keys in ``right``, without shuffling ``left``.

    Keeps all matching rows plus some false positives. The filter is sized to the broadcast
    threshold regardless of key count. It holds many times more keys than a direct broadcast
    could, and its false positive rate gradually approaches 100% as it saturates.
    """
    num_words = get_broadcast_threshold(left) // _FILTER_ROW_BYTES
    # Equal keys of different types have different hashes.
    if num_words < 1 or left.select(*keys).dtypes != right.select(*keys).dtypes:
        return left
    key_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    word_index = f"pmod({key_hash} >> 12, {num_words})"
    mask = f"(shiftleft(1L, int({key_hash} & 63)) | shiftleft(1L, int(({key_hash} >> 6) & 63)))"
    bloom_filter = right.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({mask}) AS _bits")
    )
    might_contain = F.expr(f"_word = {word_index} AND (_bits & {mask}) = {mask}")
    return left.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], *, nulls_match: bool = False
) -> DataFrame:
    """Return the rows of ``left`` whose key does not occur in ``right``."""
    distinct_keys = prune_by_keys(right, left, keys).select(*keys).distinct()
    return lookup_join(
        left, distinct_keys, keys, "left_anti", nulls_match=nulls_match
    ).select(*left.columns)


def prune_by_keys(
    df: DataFrame, key_source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prune ``df`` to the keys in ``key_source`` when worthwhile, or return it unchanged.

    Pruning applies when only the keys of ``key_source`` are small enough to broadcast. A small
    batch then costs one scan of a large stored table instead of a full shuffle.
    """
    filter_keys = key_source.select(*keys)
    if fits_broadcast(df.select(*keys)) or not fits_broadcast(filter_keys):
        return df
    return join_on(df, F.broadcast(filter_keys), keys, "left_semi", nulls_match=True)


def _add_salt(
    skewed: DataFrame, other: DataFrame, salt_factor: Column, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    """Assign one salt to each ``skewed`` row and replicate ``other`` rows for all their salts."""
    all_salts = F.explode(F.sequence(F.lit(0), salt_factor - 1))
    return skewed.withColumn(
        salt_col, assign_salt(skewed, salt_factor)
    ), other.withColumn(salt_col, all_salts)
