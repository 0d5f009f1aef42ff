"""Per-series model fitting and forecasting. Spark prepares and partitions the series; each task fits its partition."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridstar.functions.values import snap_to_zero
from gridstar.series import arima
from gridstar.series.decomposition import select_differencing_orders
from gridstar.series.monthly import PERIOD, Calendar
from gridstar.session import get_compute_parallelism

# Minimum series length required to fit a model.
MIN_MONTHS = 3 * PERIOD

_SERIES_BATCH_SIZE = 2000

_SEASONAL_NAIVE_MODEL = {
    "p": 0,
    "d": 0,
    "q": 0,
    "seasonal_p": 0,
    "seasonal_d": 1,
    "seasonal_q": 0,
    "constant_kind": "none",
}
_HISTORY_SQL_TEMPLATE = "sort_array(collect_list(struct({}, points))).points AS history"
_MODEL_COLUMNS = (
    "status string, p int, d int, q int, seasonal_p int, seasonal_d int, seasonal_q int, constant_kind string, "
    f"{', '.join(f'{term} double' for term in arima.TERMS)}, sigma2 double, aicc double, forecasts array<double>"
)


def auto_arima(
    series_df: DataFrame, keys: Sequence[str], calendar: Calendar, horizon: int = PERIOD
) -> DataFrame:
    """Select a seasonal ARIMA model per series by AICc and return its orders, coefficients and ``forecasts``.

    ``status`` is 'fitted', 'periodic' for a series that repeats exactly every year, or 'fallback' for one that
    cannot be fitted. The last two use a seasonal naive forecast, which repeats the final year.
    """

    def fit_models(rows: list[dict]) -> list[dict]:
        results, differenced, allow_constant = [], {}, []
        for index, row in enumerate(rows):
            values = np.array(row["history"], float)
            d = row["ordinary_diffs"]
            seasonal_d = row["seasonal_diffs"]
            results.append(
                {
                    **_SEASONAL_NAIVE_MODEL,
                    "status": "fallback",
                    "forecasts": np.resize(values[-PERIOD:], horizon),
                }
            )
            if len(values) < MIN_MONTHS or not np.isfinite(values).all():
                continue
            if np.array_equal(values[PERIOD:], values[:-PERIOD]):
                results[index] |= {"status": "periodic", "sigma2": 0.0}
            else:
                differenced[index] = np.convolve(
                    values, arima.differencing(d, seasonal_d), "valid"
                )
                allow_constant.append(d + seasonal_d < 2)
        for index, model in zip(
            differenced, arima.select_models(list(differenced.values()), allow_constant)
        ):
            if model is not None:
                results[index] |= build_model_record(rows[index], model)
        return results

    def build_model_record(row: dict, model: arima.Model) -> dict:
        values = np.array(row["history"], float)
        d = row["ordinary_diffs"]
        seasonal_d = row["seasonal_diffs"]
        forecasts = arima.extend(
            values, arima.differencing(d, seasonal_d), model, horizon
        )
        if not np.isfinite([*forecasts, model.aicc]).all():
            return {}
        return {
            **model.order._asdict(),
            **{
                term: coef
                for term, coef, used in zip(
                    arima.TERMS, model.weights, model.order.used
                )
                if used
            },
            "status": "fitted",
            "d": d,
            "seasonal_d": seasonal_d,
            "constant_kind": (
                ("mean", "drift")[d + seasonal_d]
                if model.order.has_constant
                else "none"
            ),
            "sigma2": np.mean(model.errors**2),
            "aicc": model.aicc,
            "forecasts": forecasts,
        }

    partitioned_df = series_df.where(calendar.contains()).repartition(
        get_compute_parallelism(series_df.sparkSession), *keys
    )
    history_df = select_differencing_orders(
        partitioned_df,
        keys,
        len(calendar),
        F.expr(_HISTORY_SQL_TEMPLATE.format("time_index")),
    )
    return _fit_per_series(history_df, keys, fit_models, _MODEL_COLUMNS)


def explode_forecasts(
    models_df: DataFrame, keys: Sequence[str], calendar: Calendar
) -> DataFrame:
    """Explode the ``forecasts`` of models fitted on ``calendar`` into one row per ``step``, with its forecast month."""
    steps_df = models_df.selectExpr(*keys, "posexplode(forecasts)").selectExpr(
        *keys, "pos + 1 AS step", "col"
    )
    return steps_df.select(
        *keys, "step", _month_of_step(calendar), F.expr("col AS raw_forecast")
    )


def fit_ar1_sma1(series_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit ARIMA(1,0,0)(0,1,1) per series and return ``ar1``, ``sma1`` and ``sigma2``.

    All three are null if the series has values that are non-finite or too large to square safely.
    """

    def fit_model(row: dict) -> dict:
        values = np.array(row["history"], float)
        return (
            dict(zip(("ar1", "sma1", "sigma2"), arima.fit_ar1_sma1(values)))
            if np.all(abs(values) < 1e150)
            else {}
        )

    partitioned_df = series_df.repartition(
        get_compute_parallelism(series_df.sparkSession), *keys
    )
    history_df = partitioned_df.groupBy(*keys).agg(
        F.expr(_HISTORY_SQL_TEMPLATE.format("month_start"))
    )
    return _fit_per_series(
        history_df,
        keys,
        lambda rows: list(map(fit_model, rows)),
        "ar1 double, sma1 double, sigma2 double",
    )


def seasonal_ar1_forecast(
    series_df: DataFrame, keys: Sequence[str], calendar: Calendar
) -> DataFrame:
    """Forecast the next year using ARIMA(0,0,0)(1,1,0) with drift.

    The model is a linear regression of each year-over-year change on the previous year's change.
    """
    window_sql = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY month_start)"
    year_ago, two_years_ago = (
        f"lag(points, {years * PERIOD}) {window_sql}" for years in (1, 2)
    )
    step_sql = f"int(months_between(month_start, DATE '{calendar.last}')) + {PERIOD}"
    return (
        series_df.selectExpr(
            "*",
            f"points - {year_ago} AS change",
            f"{year_ago} - {two_years_ago} AS before",
        )
        .groupBy(*keys)
        .agg(
            F.expr(
                "if(min(before) < max(before), regr_slope(change, before), 0D) AS slope"
            ),
            F.expr("regr_avgy(change, before) AS mean_change"),
            F.expr("regr_avgx(change, before) AS mean_before"),
            F.expr(
                f"collect_list(struct(month_start, points, change)) FILTER (WHERE {step_sql} > 0) AS final_year"
            ),
        )
        .selectExpr("*", "inline(final_year)")
        .withColumn("step", F.expr(step_sql))
        .select(
            *keys,
            "step",
            _month_of_step(calendar),
            snap_to_zero(
                F.expr("points + mean_change + slope * (change - mean_before)")
            ).alias("raw_forecast"),
        )
    )


def mask_months(
    forecasts_df: DataFrame, months: Sequence[int], fill_value: float = 0.0
) -> DataFrame:
    """Add ``forecast``: ``fill_value`` in the given months of the year, otherwise the unclipped raw forecast."""
    masked_forecast = F.when(
        F.month("month_start").isin(list(months)), fill_value
    ).otherwise(F.col("raw_forecast"))
    return forecasts_df.withColumn("forecast", masked_forecast)


def _month_of_step(calendar: Calendar) -> Column:
    return F.add_months(F.lit(calendar.last), "step").alias("month_start")


def _fit_per_series(
    history_df: DataFrame,
    keys: Sequence[str],
    fit_fn: Callable[[list[dict]], list[dict]],
    result_ddl: str,
) -> DataFrame:
    """Apply ``fit_fn`` to bounded batches of rows within each partition. Each row holds one whole series."""
    schema = StructType(
        [*(history_df.schema[key] for key in keys), *StructType.fromDDL(result_ddl)]
    )
    arrow_schema = to_arrow_schema(schema)

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _SERIES_BATCH_SIZE):
                rows = batch.slice(start, _SERIES_BATCH_SIZE).to_pylist()
                with np.errstate(all="ignore"):
                    records = [
                        {key: row[key] for key in keys} | result
                        for row, result in zip(rows, fit_fn(rows))
                    ]
                yield pa.RecordBatch.from_pylist(records, arrow_schema)

    return history_df.mapInArrow(fit_batches, schema)
