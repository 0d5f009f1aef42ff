"""Dashboard filter options, count measures and speed percentiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstar.operators.joins import union_by_name, lookup_join
from gridstar.plans.model.dimensions import DRIVER, RACE_EVENT, SEASON, TEAM, VENUE
from gridstar.plans.model.star import Star

FILTERS = {"team": (TEAM, "team_name"), "season": (SEASON, "season")}
MEMBER_COUNTS = {
    "driver_count": DRIVER,
    "team_count": TEAM,
    "race_count": RACE_EVENT,
    "venue_count": VENUE,
    "season_count": SEASON,
}
SKETCH_COLUMNS = {"times": "total_race_time", "drivers": "driver_key"}

# 2**14 registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000


def get_filter_members(star: Star) -> DataFrame:
    """Return each filter's members with their fact row counts. Null and unmatched keys are counted under null."""

    def count_facts_by_member(filter_name: str) -> DataFrame:
        dimension, attribute = FILTERS[filter_name]
        key_counts_df = star.facts.groupBy(dimension.key).count()
        return (
            key_counts_df.join(
                star.members(dimension, dimension.attributes), dimension.key, "full"
            )
            .groupBy(
                F.lit(filter_name).alias("filter_name"),
                F.col(attribute).alias("member"),
            )
            .agg(F.expr("coalesce(sum(count), 0) AS fact_rows"))
        )

    return union_by_name(map(count_facts_by_member, FILTERS))


def compute_season_counts(star: Star) -> DataFrame:
    """Count fact rows, distinct race times and referenced members of each dimension per season."""
    facts_df = star.describe(star.facts, ["season"])
    counts_df = facts_df.groupBy("season").agg(
        F.expr("count(*) AS facts"), F.expr("count(DISTINCT total_race_time) AS times")
    )
    stack_args = ", ".join(
        f"'{name}', {dimension.key}" for name, dimension in MEMBER_COUNTS.items()
    )
    fact_keys_df = facts_df.selectExpr(
        "season", f"stack({len(MEMBER_COUNTS)}, {stack_args}) AS (measure, member)"
    ).distinct()
    dimension_keys_df = union_by_name(
        star.members(dimension, []).selectExpr(
            f"'{name}' AS measure", f"{dimension.key} AS member"
        )
        for name, dimension in MEMBER_COUNTS.items()
    )
    return (
        union_by_name(
            [
                counts_df,
                lookup_join(
                    fact_keys_df, dimension_keys_df, ["measure", "member"], "left_semi"
                ),
            ]
        )
        .groupBy("season")
        .agg(
            F.expr("sum(facts) AS fact_rows"),
            F.expr("sum(times) AS distinct_times"),
            *(
                F.expr(f"count_if(measure = '{name}') AS {name}")
                for name in MEMBER_COUNTS
            ),
        )
    )


def season_sketches(star: Star) -> DataFrame:
    """Return the fact row count and HyperLogLog sketches of race times and drivers per season."""
    # Hash the values first, because hll_sketch_agg ignores empty strings.
    sketch_exprs = (
        F.expr(
            f"hll_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {_HLL_LG_CONFIG_K}) AS {name}"
        )
        for name, column in SKETCH_COLUMNS.items()
    )
    return (
        star.describe(star.facts, ["season"])
        .groupBy("season")
        .agg(F.expr("count(*) AS fact_rows"), *sketch_exprs)
    )


def estimate_distinct_counts(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct counts per season and overall, using only the output of ``season_sketches``."""
    overall_df = sketches_df.selectExpr(
        "'all' AS scope",
        "coalesce(sum(fact_rows), 0) AS fact_rows",
        *(f"hll_union_agg({name}) AS {name}" for name in SKETCH_COLUMNS),
    )
    return union_by_name(
        [sketches_df.selectExpr("'season' AS scope", "*"), overall_df]
    ).selectExpr(
        "scope",
        "season",
        "fact_rows",
        *(f"hll_sketch_estimate({name}) AS approx_{name}" for name in SKETCH_COLUMNS),
    )


def compute_speed_percentiles(star: Star) -> DataFrame:
    """Compute the exact min and max and approximate percentiles of fastest-lap speed per venue country and season."""
    return (
        star.describe(
            star.facts.where("fastest_lap_speed IS NOT NULL"), ["country", "season"]
        )
        .groupBy("country", "season")
        .agg(
            F.expr("count(*) AS speed_count"),
            F.expr("min(fastest_lap_speed) AS min_speed"),
            F.expr("max(fastest_lap_speed) AS max_speed"),
            F.percentile_approx(
                "fastest_lap_speed", [0.1, 0.5, 0.9], _PERCENTILE_ACCURACY
            ).alias("p"),
        )
        .selectExpr(
            "country",
            "season",
            "speed_count",
            "min_speed",
            "p[0] AS p10",
            "p[1] AS p50",
            "p[2] AS p90",
            "max_speed",
        )
    )
