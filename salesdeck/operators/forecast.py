"""Daily series, gap filling and the regularised linear trends behind the forecast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Elastic-net settings of the trend fits: regularisation strength and the
# L1 share of the penalty.
REG_PARAM = 0.3
ELASTIC_NET = 0.8
TARGETS = ("num_customers", "overall_sales", "overall_profit")


def fill_date_gaps(daily: DataFrame, date_col: str = "order_date",
                   measures=TARGETS) -> DataFrame:
    """Every day from the first to the last date; absent days and nulls are 0.

    Adds ``day_index`` (days since the first date). The day range comes from a
    one-row aggregate, so the generated calendar is bounded by the span of
    dates, not by the data volume.
    """
    bounds = daily.agg(F.min(date_col).alias("first"), F.max(date_col).alias("last"))
    days = bounds.select(
        F.explode(F.sequence("first", "last")).alias(date_col), "first")
    filled = days.join(daily, date_col, "left")
    zero = {m: 0 for m in measures}
    return (filled.fillna(zero)
            .withColumn("day_index", F.datediff(date_col, "first").cast("int"))
            .select(date_col, "day_index", *measures))


def _fit(x: Column, y: Column, name: str) -> list[Column]:
    """Aggregates giving slope and intercept of one elastic-net trend.

    With one feature and population moments the fit has a closed form:
    z = cov(x, y) / sd(x); slope = sign(z) * max(|z| - l*a, 0) /
    (sd(x) * (1 + l * (1 - a) / sd(y))); intercept = mean(y) - slope * mean(x);
    slope 0 when either deviation is 0.
    """
    sx, sy = F.stddev_pop(x), F.stddev_pop(y)
    z = F.covar_pop(x, y) / sx
    shrunk = F.greatest(F.abs(z) - F.lit(REG_PARAM * ELASTIC_NET), F.lit(0.0))
    slope = F.when((sx == 0) | (sy == 0) | sx.isNull() | sy.isNull(), F.lit(0.0)).otherwise(
        F.signum(z) * shrunk / (sx * (F.lit(1.0) + F.lit(REG_PARAM * (1 - ELASTIC_NET)) / sy)))
    return [slope.alias(f"{name}_slope"), F.avg(y).alias(f"{name}_mean")]


def trend_coefficients(series: DataFrame, targets=TARGETS) -> DataFrame:
    """One row: slope, intercept per target, plus the last date and index."""
    x = F.col("day_index").cast("double")
    aggs = [F.avg(x).alias("x_mean"), F.max("order_date").alias("last_date"),
            F.max("day_index").alias("last_index")]
    for t in targets:
        aggs += _fit(x, F.col(t).cast("double"), t)
    row = series.agg(*aggs)
    return row.withColumns({
        f"{t}_intercept": F.col(f"{t}_mean") - F.col(f"{t}_slope") * F.col("x_mean")
        for t in targets
    })


def trend_models(series: DataFrame, targets=TARGETS) -> DataFrame:
    """One row per target: ``target, slope, intercept``."""
    coef = trend_coefficients(series, targets)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(t).alias("target"), F.col(f"{t}_slope").alias("slope"),
                 F.col(f"{t}_intercept").alias("intercept"))
        for t in targets]))
    return coef.select(stacked.alias("m")).select("m.*")


def backtest(series: DataFrame, days: int = 365, targets=TARGETS) -> DataFrame:
    """Errors of each trend on the last ``days`` days, fitted on the days before.

    Predictions are neither rounded nor truncated. A series of ``days`` days or
    fewer gives no rows.
    """
    last_train = series.select(F.max("day_index")).scalar() - F.lit(days)
    actual = F.array(*[F.struct(F.lit(t).alias("target"), F.col(t).cast("double").alias("actual"))
                       for t in targets])
    test = (series.where((F.col("day_index") > last_train) & (last_train >= 0))
            .select("day_index", (last_train + 1).cast("bigint").alias("train_days"), F.inline(actual)))
    models = trend_models(series.where(F.col("day_index") <= last_train), targets)
    error = F.col("intercept") + F.col("slope") * F.col("day_index") - F.col("actual")
    return (test.join(models, "target").withColumn("error", error).groupBy("target", "train_days")
            .agg(F.count("*").alias("test_days"), F.avg("error").alias("mean_error"),
                 F.avg(F.abs("error")).alias("mean_abs_error"),
                 F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("root_mean_sq_error")))


def predict_horizon(series: DataFrame, days: int = 365, targets=TARGETS) -> DataFrame:
    """The ``days`` days after the last date with each trend's prediction.

    Predictions are ``intercept + slope * day_index``, truncated toward zero;
    negatives stay. Output: ``step`` (1-based), ``order_date``, ``day_index``, ``pred_<target>``.
    """
    coef = trend_coefficients(series, targets)
    ahead = coef.select("*", F.explode(F.sequence(F.lit(1), F.lit(days))).alias("k"))
    idx = F.col("last_index") + F.col("k")
    preds = {
        f"pred_{t}": (F.col(f"{t}_intercept") + F.col(f"{t}_slope") * idx.cast("double")).cast("int")
        for t in targets
    }
    return ahead.select(F.col("k").alias("step"),
                        F.date_add("last_date", F.col("k")).alias("order_date"),
                        idx.cast("int").alias("day_index"), *[v.alias(k) for k, v in preds.items()])
