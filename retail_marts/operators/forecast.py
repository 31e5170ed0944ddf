"""Revenue forecasts: one model per series, fitted in parallel.

The heavy step, reducing orders to one row per series and day, is an
ordinary Spark aggregate done by the callers. A series is then at most one
row per calendar day, so fitting it is small work; many series (one per
category or country) are fitted at once, each on its own executor task.

Two models:

* `seasonal` - additive piecewise-linear trend with 25 changepoints over the
  first 80% of history plus weekly (order 3) and yearly (order 10) Fourier
  terms, fitted by ridge regression with NumPy inside `applyInPandas`. The
  changepoint penalty matches a prior of scale 0.05 on the scaled series, the
  seasonal one a prior of scale 0.1, a tenth of the largest day: less than a
  year of history can't tell season from trend. The 80% band covers the noise
  of a day and the doubt about trend and season, so it widens with the horizon.
* `linear_weekly` - ordinary least squares line plus the mean residual of
  each weekday; expressed entirely with built-in aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import weekday
from ..functions.money import money_total
from .sales import DAILY_SALES_CTE
from .versions import CURRENT_ORDERS_CTE, with_ctes

HORIZON = 30
Z80 = 1.2815516
CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
CHANGEPOINT_SCALE = 0.05
SEASONALITY_SCALE = 0.1
WEEKLY_ORDER = 3
YEARLY_ORDER = 10


# --- seasonal model ---------------------------------------------------------

def _design(d: np.ndarray, span: float) -> np.ndarray:
    t = d / span
    cps = np.linspace(0.0, CHANGEPOINT_RANGE, CHANGEPOINTS + 1)[1:]
    cols = [np.ones_like(t), t]
    cols += [np.maximum(0.0, t - c) for c in cps]
    for period, order in ((7.0, WEEKLY_ORDER), (365.25, YEARLY_ORDER)):
        for k in range(1, order + 1):
            arg = 2.0 * np.pi * k * d / period
            cols += [np.sin(arg), np.cos(arg)]
    return np.column_stack(cols)


def fit_seasonal(dates: np.ndarray, y: np.ndarray, horizon: int = HORIZON, totals: bool = False) -> pd.DataFrame:
    """Fit one series and forecast `horizon` days after its last date, or with `totals` the sums up to each of them.

    `dates` are numpy datetime64 days; returns forecast_date, predicted,
    lower and upper columns (empty for fewer than two days).
    """
    empty = pd.DataFrame({"forecast_date": pd.Series(dtype="datetime64[ns]"),
                          "predicted_revenue": [], "predicted_revenue_lower": [], "predicted_revenue_upper": []})
    if len(y) < 2:
        return empty
    order = np.argsort(dates)
    dates, y = dates[order], y[order].astype(float)
    day0 = dates[0]
    d = (dates - day0).astype("timedelta64[D]").astype(float)
    span = max(d[-1], 1.0)
    scale = float(np.max(np.abs(y))) or 1.0
    ys = y / scale
    X = _design(d, span)
    n_hinge = CHANGEPOINTS
    base = np.r_[0, 1]
    seasonal = np.arange(2 + n_hinge, X.shape[1])
    # residual variance from a fit without changepoints, floored
    Xb = X[:, np.r_[base, seasonal]]
    coef_b, *_ = np.linalg.lstsq(Xb, ys, rcond=None)
    dof = max(len(ys) - Xb.shape[1], 1)
    sigma2 = max(float(np.sum((ys - Xb @ coef_b) ** 2)) / dof, 1e-8)
    penalty = np.zeros(X.shape[1])
    penalty[2:2 + n_hinge] = sigma2 / (2.0 * CHANGEPOINT_SCALE ** 2)
    penalty[seasonal] = sigma2 / SEASONALITY_SCALE ** 2
    doubt = np.linalg.inv(X.T @ X + np.diag(penalty) + 1e-12 * np.eye(X.shape[1]))
    beta = doubt @ (X.T @ ys)
    used = float(np.sum(doubt * (X.T @ X)))  # degrees of freedom that the fit took
    noise = float(np.sum(((ys - X @ beta) * scale) ** 2)) / max(len(ys) - used, 1.0)
    fd = d[-1] + np.arange(1, horizon + 1, dtype=float)
    future, days = _design(fd, span), np.ones(horizon)
    if totals:
        future, days = np.cumsum(future, axis=0), np.cumsum(days)
    pred = (future @ beta) * scale
    spread = np.einsum("ij,jk,ik->i", future, doubt, future)
    s = np.maximum.accumulate(np.sqrt(noise * (days + np.maximum(spread, 0.0))))
    out_dates = dates[-1] + np.arange(1, horizon + 1).astype("timedelta64[D]")
    return pd.DataFrame({"forecast_date": out_dates.astype("datetime64[ns]"), "predicted_revenue": pred,
                         "predicted_revenue_lower": pred - Z80 * s, "predicted_revenue_upper": pred + Z80 * s})


def _seasonal_group(keys: Sequence[str], horizon: int, totals: bool = False):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        dates = pd.to_datetime(pdf["date"]).values.astype("datetime64[D]")
        out = fit_seasonal(dates, pdf["y"].to_numpy(dtype=float), horizon, totals)
        for k in keys:
            out.insert(0, k, pdf[k].iloc[0] if len(pdf) else None)
        out["forecast_date"] = pd.to_datetime(out["forecast_date"]).dt.date
        return out[[*keys, "forecast_date", "predicted_revenue", "predicted_revenue_lower",
                    "predicted_revenue_upper"]]
    return fit


def forecast_seasonal(series: DataFrame, keys: Sequence[str] = (), value: str = "y",
                      horizon: int = HORIZON, totals: bool = False) -> DataFrame:
    """Trend-plus-seasonality forecast per series of (keys..., date, value), by day or as running totals.

    Only the per-day series crosses into Python, one Arrow batch per series.
    With no keys the whole input is one series, which is bounded by the
    number of calendar days.
    """
    keys = list(keys)
    data = series.select(*keys, "date", F.col(value).cast("double").alias("y"))
    key_fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in data.schema.fields if f.name in keys)
    schema = ((key_fields + ", ") if key_fields else "") + (
        "forecast_date date, predicted_revenue double, predicted_revenue_lower double, "
        "predicted_revenue_upper double")
    fit = _seasonal_group(keys, horizon, totals)
    if keys:
        return data.groupBy(*keys).applyInPandas(fit, schema)
    return data.groupBy(F.lit(0).alias("_series")).applyInPandas(
        lambda pdf: fit(pdf.drop(columns=["_series"], errors="ignore")), schema)


# --- linear weekday model ---------------------------------------------------

def forecast_linear_weekly(series: DataFrame, keys: Sequence[str] = (), value: str = "y",
                           horizon: int = HORIZON) -> DataFrame:
    """Least-squares line plus mean weekday residual, with a fixed-width 80% band.

    All steps are grouped aggregates keyed by the series keys; nothing leaves
    the JVM.
    """
    keys = list(keys)
    s = series.select(*keys, "date", F.col(value).cast("double").alias("y"))
    first = s.groupBy(*keys).agg(F.min("date").alias("_first"), F.max("date").alias("_last"),
                                 F.count("*").alias("_n")).where(F.col("_n") >= 2)
    j = s.join(first, keys, "inner") if keys else s.crossJoin(first)
    j = j.withColumn("_d", F.datediff("date", "_first").cast("double"))
    coef = j.groupBy(*keys).agg(F.regr_slope("y", "_d").alias("_b"), F.regr_intercept("y", "_d").alias("_a"))
    jr = (j.join(coef, keys, "inner") if keys else j.crossJoin(coef))
    jr = jr.withColumn("_r", F.col("y") - (F.col("_a") + F.col("_b") * F.col("_d"))).withColumn(
        "_wd", weekday("date"))
    wk = jr.groupBy(*keys, "_wd").agg(F.avg("_r").alias("_w"))
    spread = (jr.join(wk, [*keys, "_wd"], "inner")
              .groupBy(*keys).agg(F.stddev_pop(F.col("_r") - F.col("_w")).alias("_s")))
    fut = first.select(*keys, "_first", F.explode(
        F.sequence(F.date_add("_last", 1), F.date_add("_last", horizon))).alias("forecast_date"))
    fut = fut.withColumn("_wd", weekday("forecast_date")).withColumn(
        "_d", F.datediff("forecast_date", "_first").cast("double"))
    model = coef.join(spread, keys, "inner") if keys else coef.crossJoin(spread)
    f = (fut.join(model, keys, "inner") if keys else fut.crossJoin(model))
    f = f.join(wk, [*keys, "_wd"], "left")
    pred = F.col("_a") + F.col("_b") * F.col("_d") + F.coalesce(F.col("_w"), F.lit(0.0))
    return f.select(*keys, "forecast_date", pred.alias("predicted_revenue"),
                    (pred - Z80 * F.col("_s")).alias("predicted_revenue_lower"),
                    (pred + Z80 * F.col("_s")).alias("predicted_revenue_upper"))


def demand_forecast(daily: DataFrame, keys: Sequence[str] = (), horizon: int = HORIZON,
                    model: str = "seasonal", value: str = "total_revenue") -> DataFrame:
    """Point forecast with an 80% band for each series of a daily table."""
    if model == "seasonal":
        return forecast_seasonal(daily, keys, value, horizon)
    if model == "linear_weekly":
        return forecast_linear_weekly(daily, keys, value, horizon)
    raise ValueError(f"unknown model {model!r}")


def revenue_outlook(daily: DataFrame, horizon: int = HORIZON, keys: Sequence[str] = ()) -> DataFrame:
    """Revenue that the next 1 to `horizon` days will bring in total, with an 80% interval for each total.

    The days' noise adds up, and so does the doubt about trend and season, which all days share.
    """
    series = daily.select(*keys, "date", "total_revenue")
    ends = series.groupBy(*keys).agg(F.max("date").alias("_last"))
    totals = forecast_seasonal(series, keys, "total_revenue", horizon, totals=True)
    joined = totals.join(ends, list(keys)) if keys else totals.crossJoin(F.broadcast(ends))
    return joined.select(
        *keys, F.datediff("forecast_date", "_last").alias("days_ahead"), F.col("forecast_date").alias("end_date"),
        F.col("predicted_revenue").alias("expected_total"), F.col("predicted_revenue_lower").alias("lower_total"),
        F.col("predicted_revenue_upper").alias("upper_total"))


def month_end_histories(daily: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """The daily series up to each month end (cutoff, date, total_revenue) that leaves a whole horizon to compare with."""
    months = F.sequence(F.trunc("first", "month"), F.trunc("last", "month"), F.expr("INTERVAL 1 MONTH"))
    cutoffs = daily.agg(F.min("date").alias("first"), F.max("date").alias("last")).where("first IS NOT NULL").select(
        "last", F.explode(months).alias("month")).select("last", F.last_day("month").alias("cutoff"))
    history = daily.select("date", "total_revenue").join(F.broadcast(cutoffs), F.col("date") <= F.col("cutoff"))
    usable = history.groupBy("cutoff", "last").agg(F.max("date").alias("end"), F.count("*").alias("n")).where(
        (F.col("n") >= 2) & (F.date_add("end", horizon) <= F.col("last")))
    return history.drop("last").join(usable.select("cutoff"), "cutoff", "left_semi")


def forecast_backtest(daily: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Error and band coverage of both models over the days after each past month end.

    Both models are fitted to each history alone, all histories in parallel.
    The daily series has one row per calendar day, which bounds every step.
    """
    history = month_end_histories(daily, horizon)
    actual = daily.select(F.col("date").alias("forecast_date"), "total_revenue")
    revenue = F.col("total_revenue").cast("double")

    def judged(model: str, name: str, *more: F.Column) -> DataFrame:
        inside = revenue.between(F.col("predicted_revenue_lower"), F.col("predicted_revenue_upper"))
        return demand_forecast(history, ["cutoff"], horizon, model).join(actual, "forecast_date").groupBy("cutoff").agg(
            *more, F.avg(F.abs(F.col("predicted_revenue") - revenue)).alias(f"{name}_mae"),
            F.avg(inside.cast("double")).alias(f"{name}_coverage"))

    return judged("linear_weekly", "linear", F.count("*").alias("days"), money_total("total_revenue").alias(
        "actual_revenue")).join(judged("seasonal", "seasonal"), "cutoff")


# Reference SQL (DuckDB) for the linear weekday model over the daily series.
LINEAR_FORECAST_CTE = """
_s AS (SELECT date, CAST(total_revenue AS DOUBLE) AS y FROM daily_sales),
_b AS (SELECT min(date) AS f, max(date) AS l, count(*) AS n FROM _s),
_j AS (SELECT _s.*, CAST(date - f AS DOUBLE) AS d FROM _s, _b WHERE n >= 2),
_c AS (SELECT regr_slope(y, d) AS b, regr_intercept(y, d) AS a FROM _j),
_r AS (SELECT _j.*, y - (a + b * d) AS r, isodow(date) - 1 AS wd FROM _j, _c),
_w AS (SELECT wd, avg(r) AS w FROM _r GROUP BY wd),
_sd AS (SELECT stddev_pop(r - w) AS s FROM _r JOIN _w USING (wd)),
_fut AS (SELECT CAST(unnest(generate_series(l + 1, l + 30, INTERVAL 1 DAY)) AS DATE) AS forecast_date, f
         FROM _b WHERE n >= 2)
"""

DEMAND_FORECAST_LINEAR_SQL = with_ctes(CURRENT_ORDERS_CTE, DAILY_SALES_CTE, LINEAR_FORECAST_CTE, body="""
SELECT forecast_date, p AS predicted_revenue, p - 1.2815516 * s AS predicted_revenue_lower,
       p + 1.2815516 * s AS predicted_revenue_upper
FROM (SELECT forecast_date, a + b * CAST(forecast_date - f AS DOUBLE) + coalesce(w, 0) AS p, s
      FROM _fut CROSS JOIN _c CROSS JOIN _sd LEFT JOIN _w ON _w.wd = isodow(forecast_date) - 1)""")
