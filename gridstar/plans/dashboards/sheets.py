"""Definitions of the seven sheets, shared by the unfiltered queries and the filtered dashboards."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstar.operators.measures import Measure, build_measure_map, summarize
from gridstar.operators.ordering import number_rows
from gridstar.plans.model.dimensions import SEASON, TEAM
from gridstar.plans.model.star import Star

POINTS_MEASURES = {"points": Measure("sum", "points")}
KPIS = {
    "total_points": Measure("sum", "points"),
    "avg_finish": Measure("avg", "final_position"),
    "avg_grid": Measure("avg", "grid_position"),
    "avg_pitstops": Measure("avg", "pitstop_count"),
}

# KPI display names, in display order.
KPI_CAPTIONS = {
    "Total Points": "total_points",
    "Average Race Position": "avg_finish",
    "Average Grid Position": "avg_grid",
    "Average Pitstop Count": "avg_pitstops",
}
DRIVER_KPI_CAPTIONS = {**KPI_CAPTIONS, "Highest Lap Speed": "max_lap_speed"}

# Drivers are ranked by mean speed, although the sheet shows the maximum. Means equal to nine decimal places are ties.
_MEAN_SPEED_MEASURES = {"mean_lap_speed": Measure("avg", "fastest_lap_speed")}
_SPEED_DECIMALS = 9


@dataclass(frozen=True)
class Sheet:
    """Team measures grouped by at most one ``member`` column and optionally by driver."""

    name: str
    measures: Mapping[str, Measure]
    member: str | None = None
    by_season: bool = True
    by_driver: bool = False
    condition: str = "true"
    ranked_by_speed: bool = False

    def for_all_teams(self, star: Star) -> DataFrame:
        """Compute the sheet for all teams and seasons. Null members form their own groups."""
        filter_columns = ["team_name", "season"] if self.by_season else ["team_name"]
        summary_df = star.summarize(
            [*filter_columns, *self.fields], self.aggregates
        ).where(self.condition)
        return (
            _rank_by_speed(summary_df, filter_columns, self.fields)
            if self.ranked_by_speed
            else summary_df
        )

    @property
    def fields(self) -> list[str]:
        """Grouping columns other than team and season."""
        return [
            name
            for name in ("driver_name" if self.by_driver else None, self.member)
            if name
        ]

    @property
    def placement(self) -> str:
        """SQL ``stack`` arguments for a fact row: sheet name, member value and whether the sheet includes the row."""
        predicate = (
            f"chosen AND ({self.condition})" if self.by_season else self.condition
        )
        return f"'{self.name}', string({self.member or 'NULL'}), {predicate}"

    @property
    def aggregates(self) -> dict[str, Measure]:
        """Measures to compute, including any used only for ranking."""
        return {
            **self.measures,
            **(_MEAN_SPEED_MEASURES if self.ranked_by_speed else {}),
        }

    @property
    def figures(self) -> list[str]:
        """Names of the metric columns that the sheet displays."""
        return [*self.measures, *(["speed_rank"] if self.ranked_by_speed else [])]


POINTS_BY_YEAR = Sheet(
    "team_points_by_year", POINTS_MEASURES, "end_year", by_season=False
)
TEAM_KPI = Sheet("team_kpi", KPIS)
POINTS_BY_MONTH = Sheet("points_by_month", POINTS_MEASURES, "race_month")
POINTS_BY_COUNTRY = Sheet("points_by_country", POINTS_MEASURES, "country")
DRIVER_KPI = Sheet(
    "driver_kpi",
    {**KPIS, "max_lap_speed": Measure("max", "fastest_lap_speed")},
    "driver_nationality",
    by_driver=True,
    ranked_by_speed=True,
)
BEST_FINISH = Sheet(
    "monthly_best_finish",
    {"best_finish": Measure("min", "final_position")},
    "race_month",
    by_driver=True,
    condition="driver_name IS NOT NULL",
)
LAP_SPEED = Sheet(
    "lap_speed_by_country",
    {"min_lap_speed": Measure("min", "fastest_lap_speed")},
    "country",
    by_driver=True,
)

TEAM_DASHBOARD = (POINTS_BY_YEAR, TEAM_KPI, POINTS_BY_MONTH, POINTS_BY_COUNTRY)
DRIVER_DASHBOARD = (DRIVER_KPI, BEST_FINISH, LAP_SPEED)


def build_dashboard(
    star: Star, sheets: Sequence[Sheet], team: str, season: str
) -> DataFrame:
    """Compute the sheets for one team and season as a long-format table, in a single pass over the team's facts.

    All sheets must have the same ``by_driver`` setting.
    """
    facts_df = star.restrict(star.facts, TEAM, "team_name", team)
    if all(sheet.by_season for sheet in sheets):
        facts_df = star.restrict(facts_df, SEASON, "season", season)
    attributes = list(
        dict.fromkeys(["season", *(name for sheet in sheets for name in sheet.fields)])
    )
    group_columns = ["driver_name", "member"] if sheets[0].by_driver else ["member"]

    def explode_by_sheet(df: DataFrame) -> DataFrame:
        stack_args = ", ".join(sheet.placement for sheet in sheets)
        enriched_df = star.describe(df, attributes).withColumn(
            "chosen", F.col("season") == season
        )
        return enriched_df.selectExpr(
            "*", f"stack({len(sheets)}, {stack_args}) AS (sheet, member, shown)"
        ).where("shown")

    aggregates = {
        name: measure for sheet in sheets for name, measure in sheet.aggregates.items()
    }
    summary_df = summarize(
        facts_df, explode_by_sheet, ["sheet", *group_columns], aggregates
    )
    if any(sheet.ranked_by_speed for sheet in sheets):
        summary_df = _rank_by_speed(summary_df, ["sheet"], group_columns)
    measure_map = F.coalesce(
        *(
            F.when(
                F.col("sheet") == sheet.name,
                build_measure_map(zip(sheet.figures, sheet.figures)),
            )
            for sheet in sheets
        )
    )
    return summary_df.select(
        "sheet",
        *group_columns,
        F.explode(measure_map).alias("measure", "measure_value"),
    )


def unpivot_measures(
    df: DataFrame, id_columns: Sequence[str], captions: Mapping[str, str]
) -> DataFrame:
    """Unpivot the columns in ``captions`` to rows, numbered from 1 in caption order. Null values are retained."""
    exploded_df = df.select(
        *id_columns, F.posexplode(build_measure_map(captions.items()))
    )
    return exploded_df.selectExpr(
        *id_columns,
        "key AS measure_name",
        "pos + 1 AS measure_order",
        "value AS measure_value",
    )


def _rank_by_speed(
    df: DataFrame, partition_by: Sequence[str], tie_breakers: Sequence[str]
) -> DataFrame:
    order_by = [
        F.round("mean_lap_speed", _SPEED_DECIMALS).desc_nulls_last(),
        *map(F.asc_nulls_last, tie_breakers),
    ]
    ranked_df = number_rows(df, "speed_rank", order_by, partition_by)
    return ranked_df.withColumn("speed_rank", F.expr("int(speed_rank)")).drop(
        "mean_lap_speed"
    )
