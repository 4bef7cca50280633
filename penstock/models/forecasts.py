"""Flow and metered consumption forecasts, using a small outlier-robust model fitted per series."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, col, lit

from penstock.functions.dates import month_index
from penstock.functions.times import (
    BUCKET_ORIGIN,
    HOUR,
    MICROSECOND,
    time_bucket_index,
    time_bucket_start,
)
from penstock.operators.consumption import compute_monthly_usage
from penstock.operators.profiles import compute_hourly_means
from penstock.operators.readings import filter_by_time_range, get_readings_by_kind
from penstock.scaling.groups import apply_per_group
from penstock.schemas import DOUBLE, INT, schema_of

WEEK_HOURS = 168

# Maps (training steps, training values, future steps) to predicted values.
Model = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]

_WORKING_HOURS = 120
_RECENT_HOURS = 2 * WEEK_HOURS
_IRLS_ITERATIONS = 5
_FORECAST_SCHEMA = schema_of(step=INT, actual=DOUBLE, forecast=DOUBLE)


def forecast_flow(
    measurements: DataFrame,
    points: DataFrame,
    start: datetime,
    hours: int = WEEK_HOURS,
    min_hours: int = WEEK_HOURS,
) -> DataFrame:
    """Forecast each flow meter's hourly mean from ``start``, including the ``actual`` value where available.

    ``start`` must be on the hour. Training uses only earlier hours and requires ``min_hours`` per meter. The
    model is the median daily profile for weekdays and for weekends, scaled to the level of the last two weeks.
    """
    if (start - BUCKET_ORIGIN) % HOUR:
        raise ValueError(f"a forecast starts on a full hour, not at {start}")
    first_step = (start - BUCKET_ORIGIN) // HOUR
    readings = get_readings_by_kind(
        filter_by_time_range(measurements, None, start + hours * HOUR - MICROSECOND),
        points,
        ["flow"],
    )
    history = compute_hourly_means(readings).select(
        "point_id", time_bucket_index(col("hour_start"), HOUR).alias("step"), "value"
    )
    forecasts = _forecast_per_key(
        history,
        "point_id",
        np.arange(first_step, first_step + hours),
        min_hours,
        _forecast_weekly_seasonal,
    )
    return forecasts.select(
        "point_id",
        time_bucket_start(col("step"), HOUR).alias("hour_start"),
        "actual",
        "forecast",
    )


def forecast_consumption(
    consumption: DataFrame, start: date, months: int = 3, min_months: int = 24
) -> DataFrame:
    """Forecast each tag's monthly usage from the month of ``start``, including the ``actual`` value where available.

    Training uses only earlier months and requires ``min_months`` per tag. The model is an exponential
    trend with multiplicative annual seasonality.
    """
    first_step = start.year * 12 + start.month - 1
    monthly_usage = compute_monthly_usage(consumption)
    history = monthly_usage.select(
        "tag", month_index("month").alias("step"), col("used_m3").alias("value")
    )
    forecasts = _forecast_per_key(
        history,
        "tag",
        np.arange(first_step, first_step + months),
        min_months,
        _forecast_trend_seasonal,
    )
    month = add_months(lit(start.replace(day=1)), col("step") - first_step)
    return forecasts.select("tag", month.alias("month"), "actual", "forecast")


def _forecast_per_key(
    history: DataFrame, key: str, future: np.ndarray, min_steps: int, model: Model
) -> DataFrame:
    """Forecast each key by fitting ``model`` on the steps before ``future``. Group size is bounded by the time range."""

    def forecast_series(step: np.ndarray, value: np.ndarray) -> dict[str, list]:
        sort_idx = np.argsort(step)
        train_idx = sort_idx[step[sort_idx] < future[0]]
        if len(train_idx) < max(min_steps, 1):
            return dict.fromkeys(_FORECAST_SCHEMA.names, [])
        actuals = dict(zip(step.tolist(), value.tolist()))
        with np.errstate(all="ignore"):
            predicted = np.nan_to_num(model(step[train_idx], value[train_idx], future))
        return {
            "step": future,
            "actual": [actuals.get(t) for t in future],
            "forecast": np.maximum(predicted, 0.0),
        }

    return apply_per_group(history, [key], forecast_series, _FORECAST_SCHEMA)


def _forecast_weekly_seasonal(
    hours: np.ndarray, flows: np.ndarray, future: np.ndarray
) -> np.ndarray:
    """Forecast from a weekly profile scaled to the recent level. Hour 0 is a Monday at 00:00."""
    is_weekend = hours % WEEK_HOURS >= _WORKING_HOURS
    weekday_profile, weekend_profile = (
        (
            _daily_profile(hours[mask], flows[mask])
            if mask.any()
            else _daily_profile(hours, flows)
        )
        for mask in (~is_weekend, is_weekend)
    )
    weekly_profile = np.concatenate(
        [np.tile(weekday_profile, 5), np.tile(weekend_profile, 2)]
    )
    baseline = weekly_profile[hours % WEEK_HOURS]
    recent_mask = (hours > hours[-1] - _RECENT_HOURS) & (baseline > 0)
    level = (
        np.median(flows[recent_mask] / baseline[recent_mask])
        if recent_mask.any()
        else 1.0
    )
    return level * weekly_profile[future % WEEK_HOURS]


def _daily_profile(hours: np.ndarray, flows: np.ndarray) -> np.ndarray:
    """Return the median flow per hour of day, interpolating sparse hours that slow loggers sample only during bursts."""
    counts = np.bincount(hours % 24, minlength=24)
    well_sampled_hours = np.flatnonzero(4 * counts >= counts.max())
    medians = [np.median(flows[hours % 24 == hour]) for hour in well_sampled_hours]
    return np.interp(np.arange(24), well_sampled_hours, medians, period=24)


def _forecast_trend_seasonal(
    months: np.ndarray, used: np.ndarray, future: np.ndarray
) -> np.ndarray:
    """Forecast with log-linear regression, using IRLS to downweight double-billed or unbilled months."""
    is_positive = np.isfinite(used) & (used > 0)
    if is_positive.sum() < max(12, len(used) / 2):
        return np.full(len(future), np.median(used))

    def build_design_matrix(steps: np.ndarray) -> np.ndarray:
        angle = 2 * np.pi * steps / 12
        return np.column_stack(
            [
                np.ones(len(steps)),
                (steps - future[0]) / 12,
                np.sin(angle),
                np.cos(angle),
            ]
        )

    design = build_design_matrix(months[is_positive])
    target = np.log(used[is_positive])
    weights = np.ones(len(target))
    for _ in range(_IRLS_ITERATIONS):
        coefficients = np.linalg.lstsq(
            design * weights[:, None], target * weights, rcond=None
        )[0]
        residuals = target - design @ coefficients
        weights = 1 / np.hypot(1, residuals / (3 * np.median(np.abs(residuals)) + 1e-9))
    return np.exp(build_design_matrix(future) @ coefficients)
