"""Forecasts of monthly count series, every key fitted in parallel.

Three models:

* **Trend plus calendar month** (``seasonal_forecast``): ``count = a + b*x``
  by least squares, ``x`` the months since the series' first month (gaps keep
  their distance), plus each calendar month's mean residual. Everything is a
  window aggregate over the key, so it runs JVM-side with no Python.
* **Changepoint trend plus yearly seasonality** (``changepoint_forecast``):
  the fuller form of the same idea, fitted per key by ``applyInPandas``.
* **ARIMA(1,1,1) without constant** (``arima_forecast``): conditional sum of
  squares after one difference, fitted per key by ``applyInPandas``.

A pandas group is one key's monthly series (one row per month), so memory
per task is bounded by the span of months, not by the event count. Every
model gives a key the same forecast alone or among other keys.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, DateType, DoubleType, LongType, StructField, StructType,
)

from civicpulse.operators import arima, changepoint
from civicpulse.operators.series import with_future_months

# The per-series fits run in Python workers; shipping their modules by value
# lets them run even where the package is not installed on the executors.
cloudpickle.register_pickle_by_value(arima)
cloudpickle.register_pickle_by_value(changepoint)


def _key_window(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys) if keys else Window.partitionBy()


def _fit_trend_season(rows: DataFrame, keys: Sequence[str], period: str, value: str,
                      train: str) -> DataFrame:
    """Add ``raw``: the trend-plus-calendar-month prediction for every row.

    ``train`` marks the rows the fit may use; other rows (future or held-out
    months) only receive predictions.
    """
    w = _key_window(keys)
    y = F.when(F.col(train), F.col(value).cast("double"))
    fx = F.when(F.col(train), F.col("_x").cast("double"))
    with_x = rows.withColumn(
        "_x", F.months_between(F.col(period), F.min(F.when(F.col(train), F.col(period))).over(w))
        .cast("int"))
    sums = with_x.withColumns({
        "_n": F.count(y).over(w), "_sx": F.sum(fx).over(w), "_sy": F.sum(y).over(w),
        "_sxy": F.sum(fx * y).over(w), "_sxx": F.sum(fx * fx).over(w),
    })
    den = F.col("_n") * F.col("_sxx") - F.col("_sx") * F.col("_sx")
    slope = F.when(den != 0, (F.col("_n") * F.col("_sxy") - F.col("_sx") * F.col("_sy")) / den) \
        .otherwise(F.lit(0.0))
    fitted = sums.withColumn("_b", slope).withColumn(
        "_a", (F.col("_sy") - F.col("_b") * F.col("_sx")) / F.col("_n"))
    trend = F.col("_a") + F.col("_b") * F.col("_x")
    resid = fitted.withColumns({"_trend": trend, "_cal": F.month(period)}).withColumn(
        "_res", F.when(F.col(train), F.col(value) - F.col("_trend")))
    effect = F.coalesce(F.avg("_res").over(Window.partitionBy(*keys, "_cal")), F.lit(0.0))
    out = resid.withColumn("raw", F.col("_trend") + effect)
    return out.drop("_x", "_n", "_sx", "_sy", "_sxy", "_sxx", "_b", "_a", "_trend", "_cal",
                    "_res")


def truncate_prediction(raw: str = "raw"):
    """Round to 6 decimals (so 171.9999999 is 172), then truncate toward zero."""
    return F.round(F.col(raw), 6).cast("long")


def seasonal_forecast(series: DataFrame, keys: Sequence[str], horizon: int = 3,
                      period: str = "period", value: str = "count",
                      include_history: bool = True) -> DataFrame:
    """Trend-plus-calendar-month predictions per key.

    Returns ``keys..., period, raw, count, is_forecast``: one row per present
    month (when ``include_history``) and per each of the ``horizon`` months
    after the key's last present month. ``count`` is ``raw`` rounded to 6
    decimals and truncated toward zero.
    """
    counts = series.select(*keys, period, F.col(value).cast("long").alias(value))
    rows = with_future_months(counts, keys, horizon, period, value, "_train")
    fitted = _fit_trend_season(rows, keys, period, value, "_train")
    if not include_history:
        fitted = fitted.where(~F.col("_train"))
    return fitted.select(*keys, period, "raw", truncate_prediction().alias("count"),
                         (~F.col("_train")).alias("is_forecast"))


def seasonal_backtest(series: DataFrame, keys: Sequence[str], holdout: int = 3,
                      period: str = "period", value: str = "count") -> DataFrame:
    """Accuracy of the trend-plus-season model on each key's last ``holdout`` months.

    Keys with at least ``holdout + 1`` present months are fitted on the rest
    and scored: ``mae`` over all held-out months, ``mape`` over those with a
    nonzero count (null when all are zero).
    """
    rows = _split_last_months(series, keys, holdout, period)
    fitted = _fit_trend_season(rows, keys, period, value, "_train").where(~F.col("_train"))
    return _accuracy(fitted, keys, value)


def _split_last_months(series: DataFrame, keys: Sequence[str], holdout: int, period: str) -> DataFrame:
    """Series of more than ``holdout`` months, with ``_train`` false for the last ``holdout``."""
    w = _key_window(keys)
    ranked = series.withColumns({
        "_back": F.row_number().over(w.orderBy(F.col(period).desc())),
        "_len": F.count(F.lit(1)).over(w),
    }).where(F.col("_len") >= holdout + 1)
    return ranked.withColumn("_train", F.col("_back") > holdout)


def _accuracy(predicted: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    err = F.abs(F.col("raw") - F.col(value))
    return predicted.groupBy(*keys).agg(
        F.avg(err).alias("mae"),
        F.avg(F.when(F.col(value) != 0, err / F.col(value) * 100)).alias("mape"))


def changepoint_backtest(series: DataFrame, keys: Sequence[str], holdout: int = 3,
                         period: str = "period", value: str = "count") -> DataFrame:
    """Accuracy of the changepoint model on each key's last ``holdout`` months.

    Keys, held-out months and measures are those of ``seasonal_backtest``; the
    model sees the earlier months only, with the settings of ``changepoint_forecast``.
    """
    schema = StructType([*[series.schema[k] for k in keys], StructField(value, LongType()),
                         StructField("raw", DoubleType())])

    def predict(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(period)
        dates = pd.to_datetime(pdf[period])
        months = dates.dt.month.to_numpy()
        offsets = (dates.dt.year * 12 + dates.dt.month).to_numpy(dtype=float)
        offsets -= offsets[0]
        train = pdf["_train"].to_numpy()
        _, ahead = changepoint.fit_changepoint_trend(
            offsets[train], months[train], pdf[value].to_numpy()[train], offsets[~train], months[~train])
        return pdf.loc[~pdf["_train"], [*keys, value]].assign(raw=ahead)

    rows = _split_last_months(series, keys, holdout, period).select(*keys, period, value, "_train")
    return _accuracy(rows.groupBy(*keys).applyInPandas(predict, schema), keys, value)


def arima_forecast(series: DataFrame, keys: Sequence[str], horizon: int = 3,
                   period: str = "period", value: str = "count",
                   forecast: str = "forecast") -> DataFrame:
    """ARIMA(1,1,1) forecasts of the ``horizon`` months after each key's last present month.

    The present months' counts are taken in order; gaps are ignored.
    """
    key_fields = [series.schema[k] for k in keys]
    schema = StructType([*key_fields, StructField(period, DateType()),
                         StructField(forecast, DoubleType())])

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(period)
        preds = arima.forecast_111(pdf[value].to_numpy(), horizon)
        last = pd.Timestamp(pdf[period].iloc[-1])
        months = [(last + pd.DateOffset(months=h + 1)).date() for h in range(horizon)]
        data = {k: [pdf[k].iloc[0]] * horizon for k in keys}
        data.update({period: months, forecast: preds})
        return pd.DataFrame(data)

    return series.select(*keys, period, value).groupBy(*keys).applyInPandas(fit, schema)


def changepoint_forecast(series: DataFrame, keys: Sequence[str], horizon: int = 3,
                         period: str = "period", value: str = "count",
                         n_changepoints: int = 25, harmonics: int = 6) -> DataFrame:
    """Piecewise-linear trend with changepoints plus yearly seasonality, per key.

    The fuller form of the trend-plus-season model: hinge terms let the
    slope change (shrunk by ridge penalties so only real breaks move it) and
    Fourier terms give a smooth yearly shape. Each key's monthly series is
    fitted by ``applyInPandas``; a group holds one row per month. Returns
    ``keys..., period, raw, count, is_forecast`` for the present months and
    the ``horizon`` months after each key's last one.
    """
    key_fields = [series.schema[k] for k in keys]
    schema = StructType([*key_fields, StructField(period, DateType()),
                         StructField("raw", DoubleType()), StructField("count", LongType()),
                         StructField("is_forecast", BooleanType())])

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(period)
        dates = pd.to_datetime(pdf[period])
        first = dates.iloc[0]
        offsets = ((dates.dt.year - first.year) * 12 + dates.dt.month - first.month).to_numpy()
        last = dates.iloc[-1]
        future = [last + pd.DateOffset(months=h + 1) for h in range(horizon)]
        future_offsets = np.array([offsets[-1] + h + 1 for h in range(horizon)], dtype=float)
        fitted, ahead = changepoint.fit_changepoint_trend(
            offsets.astype(float), dates.dt.month.to_numpy(), pdf[value].to_numpy(),
            future_offsets, np.array([d.month for d in future]), n_changepoints, harmonics)
        raw = np.concatenate([fitted, ahead])
        out = {k: [pdf[k].iloc[0]] * len(raw) for k in keys}
        out.update({
            period: [d.date() for d in dates] + [d.date() for d in future],
            "raw": raw,
            "count": np.trunc(np.round(raw, 6)).astype("int64"),
            "is_forecast": [False] * len(fitted) + [True] * horizon,
        })
        return pd.DataFrame(out)

    return series.select(*keys, period, value).groupBy(*keys).applyInPandas(fit, schema)


def arima_parameters(series: DataFrame, keys: Sequence[str], period: str = "period",
                     value: str = "count") -> DataFrame:
    """Fitted ARIMA(1,1,1) ``phi``, ``theta`` and conditional sum of squares per key.

    Null parameters mark the short or constant series that forecast their
    last value. For diagnostics and for checking fits against other solvers.
    """
    key_fields = [series.schema[k] for k in keys]
    schema = StructType([*key_fields, StructField("points", LongType()),
                         StructField("phi", DoubleType()), StructField("theta", DoubleType()),
                         StructField("css", DoubleType())])

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        values = pdf.sort_values(period)[value].to_numpy().astype(float)
        params = arima.parameters_111(values)
        phi, theta = params if params else (None, None)
        css = arima.css_111(values, phi, theta) if params else None
        out = {k: [pdf[k].iloc[0]] for k in keys}
        out.update({"points": [len(values)], "phi": [phi], "theta": [theta], "css": [css]})
        return pd.DataFrame(out)

    return series.select(*keys, period, value).groupBy(*keys).applyInPandas(fit, schema)
