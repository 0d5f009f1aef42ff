"""Equi-joins that tolerate key skew on either side.

Unbounded tables never get a broadcast hint: Spark checks a side's size before broadcasting it, or else shuffles it.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstar.functions.values import quoted

# Maximum number of 64-bit words in a key bitmap, stored one per row. Must be a power of two.
_SIEVE_WORDS = 2**21

# A key with at most this many rows on the right side of a join needs no skew handling on that side.
_MAX_MATCHES_PER_KEY = 1000

_COLLECT_MAP_SQL = "map_from_entries(collect_list(struct(_key, {0})) FILTER (WHERE {0} IS NOT NULL)) AS {0}"


def hide_partitioning(rows: DataFrame) -> DataFrame:
    """Hide the output partitioning of ``rows`` from the planner without moving any data.

    Adaptive query execution (AQE) splits skewed join partitions only if both sides come directly from a shuffle and no
    later operator relies on the join's partitioning. Aggregating by the join key, before or after, would prevent that.
    """
    return rows.coalesce(2**31 - 1)


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Join ``rows`` to a lookup table with unique keys. Hot keys in ``rows`` are split at runtime.

    Null keys never match unless ``null_safe`` is set, in which case they match each other.
    """
    table = hide_partitioning(table)
    if not null_safe:
        return rows.join(table, list(on), how)
    right_keys = {key: f"_matched_{key}" for key in on}
    condition = F.expr(
        " AND ".join(
            f"{quoted(key)} <=> {quoted(right_key)}"
            for key, right_key in right_keys.items()
        )
    )
    return rows.join(table.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def find_hot_keys(rows: DataFrame, on: Sequence[str], threshold: int) -> DataFrame:
    """Return the keys that occur in more than ``threshold`` rows, ignoring keys that contain a null."""
    return (
        rows.dropna(subset=list(on))
        .groupBy(*on)
        .count()
        .where(F.col("count") > threshold)
        .select(*on)
    )


def multi_lookup_join(
    rows: DataFrame, tables: Mapping[str, DataFrame], group_col: str
) -> DataFrame:
    """Inner-join ``rows`` to several lookup tables, shuffling ``rows`` only once.

    ``tables`` maps each join key to a table that is unique on that key. The lookup rows needed by each ``group_col``
    value are collected into a single row of maps, which the input rows then index by key. Every group must therefore
    be small, and all keys must have the same type. Null keys and null groups never match.
    """
    lookup_cols = {key: f"_of_{index}" for index, key in enumerate(tables)}
    group_keys = (
        rows.select(group_col, F.posexplode(F.array(*tables)).alias("_place", "_key"))
        .dropna()
        .distinct()
    )
    lookup_rows = union_by_name(
        table.select(
            F.lit(index).alias("_place"),
            F.col(key).alias("_key"),
            F.struct(*table.drop(key).columns or [F.lit(True)]).alias(lookup_cols[key]),
        )
        for index, (key, table) in enumerate(tables.items())
    )
    group_maps = (
        lookup_join(
            hide_partitioning(group_keys), lookup_rows, ["_place", "_key"], "inner"
        )
        .repartition(group_col)
        .groupBy(group_col)
        .agg(
            *(
                F.expr(_COLLECT_MAP_SQL.format(lookup_col))
                for lookup_col in lookup_cols.values()
            )
        )
    )
    lookups_sql = ", ".join(
        f"{lookup_col}[{quoted(key)}] AS {lookup_col}"
        for key, lookup_col in lookup_cols.items()
    )
    value_cols = [
        f"{lookup_cols[key]}.{quoted(name)}"
        for key, table in tables.items()
        for name in table.columns
        if name != key
    ]
    # Wrap the map lookups in a generator so they run once per row and are not copied into each downstream filter.
    return (
        lookup_join(rows, group_maps, [group_col], "inner")
        .selectExpr(*map(quoted, rows.columns), f"inline(array(struct({lookups_sql})))")
        .where(
            " AND ".join(
                f"{lookup_col} IS NOT NULL" for lookup_col in lookup_cols.values()
            )
        )
        .selectExpr(*map(quoted, rows.columns), *value_cols)
    )


def prefilter_by_key(rows: DataFrame, table: DataFrame, on: Sequence[str]) -> DataFrame:
    """Drop nearly all ``rows`` whose key is not in ``table``, before any shuffle. Matching rows are never dropped."""
    return split_by_key_bitmap(rows, table, on)[0]


def split_by_key_bitmap(
    rows: DataFrame, table: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches and definite non-matches against ``table``.

    The key hashes are broadcast as a fixed-size bitmap (a single-hash Bloom filter), whose false positive rate rises
    as it fills. Key types must match, and both inputs must be deterministic.
    """
    bit_index = F.xxhash64(*on).bitwiseAND(64 * _SIEVE_WORDS - 1)
    word_index = F.shiftright(bit_index, 6)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    bitmap = table.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == F.col("_word")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0)
    return rows.join(F.broadcast(bitmap), is_set, "left_semi"), rows.join(
        F.broadcast(bitmap), is_set, "left_anti"
    )


def left_join(rows: DataFrame, table: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left-join ``rows`` to a table that may have duplicate keys, returning one row per match. Null keys never match.

    AQE splits skewed partitions only on the left side of a left join, but on both sides of an inner join, even when
    their rows are identical. This therefore unions an inner join with the unmatched rows. Both branches use null-safe
    equality against a table with no null keys, which stops the planner from filtering ``rows`` in just one branch and
    lets them reuse the same shuffle.
    """
    table = table.where(" AND ".join(f"{quoted(key)} IS NOT NULL" for key in on))
    matched = lookup_join(rows, table, on, "inner", null_safe=True)
    # An anti join, or null literals after it, would let the planner rewrite ``rows`` and shuffle them a second time.
    keys = union_by_name(
        [table.select(*on).distinct().withColumn("_found", F.lit(True)), table.limit(0)]
    )
    unmatched = (
        lookup_join(rows, keys, on, null_safe=True)
        .where("_found IS NULL")
        .drop("_found")
    )
    return union_by_name([matched, unmatched])


def left_join_stored(rows: DataFrame, table: DataFrame, on: Sequence[str]) -> DataFrame:
    """Like ``left_join``, for a table that is cheap to rescan. Use a single join unless the table has a hot key.

    Composite keys are counted only where their first column is frequent, so list the coarsest column first.
    """
    skew_candidates = (
        prefilter_by_key(
            table, find_hot_keys(table, on[:1], _MAX_MATCHES_PER_KEY), on[:1]
        )
        if len(on) > 1
        else table
    )
    if not find_hot_keys(skew_candidates, on, _MAX_MATCHES_PER_KEY).isEmpty():
        return left_join(rows, table, on)
    return rows.join(table, list(on), "left").select(
        *map(quoted, dict.fromkeys([*rows.columns, *table.columns]))
    )


def suffix_overlapping_columns(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> tuple[DataFrame, DataFrame]:
    """Add suffixes to the non-key columns present on both sides, so that a join keeps both values."""
    overlapping = (set(left.columns) & set(right.columns)) - set(on)
    return (
        left.withColumnsRenamed({name: name + suffixes[0] for name in overlapping}),
        right.withColumnsRenamed({name: name + suffixes[1] for name in overlapping}),
    )


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union all tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)
