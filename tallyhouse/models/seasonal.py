"""Seasonal regression for a single daily sales series. Runs inside Spark tasks."""

from __future__ import annotations

import numpy as np
import pandas as pd

# Ridge penalty: shrinks each coefficient towards zero with the weight of this many average days.
_PRIOR_DAYS = 0.5
_LEVEL_DAYS = 56
_MAX_ITERATIONS = 50
# Black Friday through the day after Cyber Monday, as day offsets from Thanksgiving.
_SALE_DAYS = range(1, 6)


def forecast_daily_series(history: pd.Series, future: pd.DatetimeIndex) -> np.ndarray:
    """Forecast a gap-free daily series as trend x month x weekday x sale day, fitted by Poisson regression.

    The forecast is rescaled to the level of the last eight weeks, so that it follows recent sales when
    the trend has changed.
    """
    sales = history.to_numpy(float).clip(min=0)
    if not sales.any():
        return np.zeros(len(future))
    first_sale_index = np.flatnonzero(sales)[0]
    sales = sales[first_sale_index:]
    design = _build_design_matrix(history.index[first_sale_index:].append(future))
    predictions = np.exp(
        design @ _fit_poisson_ridge(design[: len(sales)], sales / sales.mean())
    )
    fitted, forecast = np.split(predictions, [len(sales)])
    return forecast * sales[-_LEVEL_DAYS:].sum() / fitted[-_LEVEL_DAYS:].sum()


def _build_design_matrix(days: pd.DatetimeIndex) -> np.ndarray:
    years = np.arange(len(days)) / 365
    earliest_thanksgiving = pd.DatetimeIndex(
        [pd.Timestamp(year, 11, 22) for year in days.year]
    )
    days_since_thanksgiving = (days - earliest_thanksgiving).days - (
        3 - earliest_thanksgiving.dayofweek
    ) % 7
    return np.column_stack(
        [
            np.ones(len(days)),
            years - years.mean(),
            *(days.month == month for month in range(1, 13)),
            *(days.dayofweek == weekday for weekday in range(7)),
            *(days_since_thanksgiving == offset for offset in _SALE_DAYS),
        ]
    )


def _fit_poisson_ridge(design: np.ndarray, observed: np.ndarray) -> np.ndarray:
    """Fit the coefficients with Newton's method, damping steps so that an outlier day cannot cause overshoot."""
    coefficients = np.zeros(design.shape[1])
    penalty = _PRIOR_DAYS * np.eye(len(coefficients))
    for _ in range(_MAX_ITERATIONS):
        expected = np.exp(design @ coefficients)
        gradient = design.T @ (observed - expected) - penalty @ coefficients
        step = np.linalg.solve((design.T * expected) @ design + penalty, gradient)
        coefficients += step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return coefficients
