"""Forecast daily fuel demand per region and fuel, using the last weeks as a holdout set.

Daily demand is modelled as a linear trend times a weekday seasonality factor. The factors are
shared by the whole network. Each series has its own level; its slope is shrunk towards the
network growth rate. Noisier series are shrunk more, which keeps small series from overfitting.
"""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.arguments import require_positive
from tallyhouse.functions.amounts import sum_litres
from tallyhouse.functions.dates import utc_date
from tallyhouse.operators.changes import apply_defaults
from tallyhouse.operators.lookup import lookup
from tallyhouse.plans.fuel.analytics import with_sale_region
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.warehouse import Replace, open_warehouse

logger = logging.getLogger(__name__)

SERIES_KEY = ["region_name", "fuel_type_name"]
# Prior standard deviation of a series' daily growth around the network's, as a fraction of its level.
_GROWTH_SPREAD = 0.001


def aggregate_daily_demand(sales: DataFrame, outlets: DataFrame) -> DataFrame:
    """Sum the `litres` sold per series and `day`, omitting days without sales."""
    return (
        with_sale_region(sales, outlets)
        .groupBy(*SERIES_KEY, utc_date("sale_timestamp").alias("day"))
        .agg(sum_litres("quantity_l").alias("litres"))
    )


def _fill_missing_days(
    series: DataFrame, demand: DataFrame, start: date, end: date
) -> DataFrame:
    """Return each series' demand for every day in the range, filling missing days with 0."""
    date_spine = series.withColumn(
        "day", F.explode(F.sequence(F.lit(start), F.lit(end)))
    )
    return apply_defaults(lookup(date_spine, demand, [*SERIES_KEY, "day"]), litres=0)


def _compute_weekday_factors(history: DataFrame) -> list[float]:
    """Return Monday-to-Sunday demand relative to an average day, defaulting to 1 without data."""
    means = dict(history.groupBy(F.weekday("day")).avg("demand").collect())
    overall_mean = sum(means.values()) / len(means) if means else 0
    if overall_mean <= 0:
        return [1.0] * 7
    return [
        max(means.get(weekday, overall_mean), 0) / overall_mean for weekday in range(7)
    ]


def _fit_trends(deseasonalised: DataFrame) -> DataFrame:
    """Fit a linear trend per series through (`centre`, `level`) with a regularised daily `slope`."""
    ols_fits = deseasonalised.groupBy(*SERIES_KEY).agg(
        F.regr_avgy("demand", "t").alias("level"),
        F.regr_avgx("demand", "t").alias("centre"),
        F.regr_slope("demand", "t").alias("slope"),
        F.try_divide(F.var_samp("demand"), F.regr_sxx("demand", "t")).alias(
            "slope_variance"
        ),
    )
    network_growth = ols_fits.agg(F.try_divide(F.sum("slope"), F.sum("level"))).scalar()
    prior_slope = network_growth * F.col("level")
    prior_variance = (F.col("level") * _GROWTH_SPREAD) ** 2
    weight = F.try_divide(prior_variance, prior_variance + F.col("slope_variance"))
    slope = prior_slope + weight * (F.col("slope") - prior_slope)
    return ols_fits.select(*SERIES_KEY, "level", "centre", slope.alias("slope")).fillna(
        0.0
    )


def forecast_demand(
    demand: DataFrame, first_day: date, start: date, end: date
) -> DataFrame:
    """Forecast `start` through `end`, training on `first_day` up to but excluding `start`."""
    training = demand.filter(F.col("day") < start)
    t = F.datediff("day", F.lit(start))
    history = _fill_missing_days(
        training.select(*SERIES_KEY).distinct(),
        training,
        first_day,
        start - timedelta(1),
    )
    history = history.withColumns({"t": t, "demand": F.col("litres").cast("double")})
    weekday_factor = F.lit(_compute_weekday_factors(history))[F.weekday("day")]
    trends = _fit_trends(
        history.withColumn("demand", F.try_divide("demand", weekday_factor))
    )
    trend = F.col("level") + F.col("slope") * (t - F.col("centre"))
    return _fill_missing_days(trends, demand, start, end).select(
        *SERIES_KEY,
        F.col("day").alias("forecast_date"),
        F.col("litres").alias("actual_litres"),
        F.round(F.greatest(trend * weekday_factor, F.lit(0.0)), 3).alias(
            "forecast_litres"
        ),
    )


def _evaluate_forecast(
    forecast: DataFrame, training: DataFrame, training_days: int
) -> DataFrame:
    """Sum the squared errors of the forecast and of a baseline predicting each series' training mean."""
    daily_mean = F.try_divide(F.sum("litres").cast("double"), F.lit(training_days))
    baseline = training.groupBy(*SERIES_KEY).agg(daily_mean.alias("mean_litres"))
    actual = F.col("actual_litres").cast("double")
    return lookup(forecast, baseline, SERIES_KEY).agg(
        F.count("*").alias("forecast_count"),
        F.sum((F.col("forecast_litres") - actual) ** 2).alias("model_squared_error"),
        F.sum((F.col("mean_litres") - actual) ** 2).alias("mean_day_squared_error"),
    )


def fuel_demand_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, test_days: int = 28
) -> DataFrame:
    """Forecast daily litres per region and fuel for the last `test_days`, training on earlier days.

    Publishes `demand_forecast`, and the model and mean-baseline errors as `demand_forecast_error`.
    """
    require_positive("test_days", test_days)
    warehouse = open_warehouse(spark, data_dir, out_dir)
    sales = warehouse.read("fuel_sales")
    date_range = sales.agg(
        utc_date(F.min("sale_timestamp")), utc_date(F.max("sale_timestamp"))
    ).first()
    first_day, last_day = (day or warehouse.run_at.date() for day in date_range)
    test_start = last_day - timedelta(test_days - 1)
    demand = stage(aggregate_daily_demand(sales, warehouse.read("outlets")))
    training = demand.filter(F.col("day") < test_start)
    with warehouse.all_or_nothing():
        forecast = forecast_demand(demand, first_day, test_start, last_day)
        warehouse.publish({"demand_forecast": Replace(forecast)})
        metrics = _evaluate_forecast(
            warehouse.read("demand_forecast"), training, (test_start - first_day).days
        )
        warehouse.publish({"demand_forecast_error": Replace(metrics)})
    logger.info(
        "demand forecast: %s", warehouse.read("demand_forecast_error").first().asDict()
    )
    return warehouse.read("demand_forecast")
