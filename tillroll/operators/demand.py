"""Weekly demand: what will be sold in the coming weeks."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AHEAD = 4


def forecast_units(sales: DataFrame, product: str, day: str, units: str, as_of: datetime.date, window: int = 8) -> DataFrame:
    """(product_type, week_start, actual_units, last_units, forecast_units) for the four weeks before ``as_of`` and the four from it on.

    The forecast is the mean of the last ``window`` weeks known, or of those since the product's
    first sale.  The weeks before ``as_of`` are a test: their forecast knows only what was sold before
    them.  ``last_units`` is the last known week, the simplest forecast.  Later sales are errors and left
    out.  Sales are added up in one pass, one row for each product.
    """
    # Week -1 is the last one before as_of.
    week = F.floor(F.datediff(F.col(day), F.lit(as_of)) / 7)
    between = lambda first, last: F.coalesce(F.sum(F.when(week.between(first, last), F.greatest(F.col(units), F.lit(0.0)))), F.lit(0.0))
    starts = {"test": -AHEAD, "next": 0}
    sums = {f"_{name}": between(start - window, start - 1) for name, start in starts.items()}
    last = {f"_last_{name}": between(start - 1, start - 1) for name, start in starts.items()}
    actual = [F.coalesce(F.sum(F.when(week == w, F.col(units))), F.lit(0.0)).alias(f"_week{-w}") for w in range(-AHEAD, 0)]
    known = sales.filter(F.col(day) < F.lit(as_of)).groupBy(F.col(product).alias("product_type"))
    totals = known.agg(F.min(week).alias("_first"), *actual, *[c.alias(name) for name, c in (sums | last).items()])

    def row(name: str, start: int, w: int) -> Column:
        weeks = F.greatest(F.least(F.lit(start) - F.col("_first"), F.lit(window)), F.lit(1))
        return F.struct(
            F.lit(as_of + datetime.timedelta(7 * w)).alias("week_start"),
            (F.col(f"_week{-w}") if w < 0 else F.lit(None)).cast("double").alias("actual_units"),
            F.col(f"_last_{name}").alias("last_units"),
            (F.col(f"_{name}") / weeks).alias("forecast_units"),
        )

    rows = [row(name, start, start + i) for name, start in starts.items() for i in range(AHEAD)]
    return totals.select("product_type", F.explode(F.array(*rows)).alias("w")).select("product_type", "w.*")


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Units by which the test weeks were missed in total, by the forecast and by repeating the last known week."""
    off = lambda guess: F.sum(F.abs(F.col(guess) - F.col("actual_units")))
    return forecast.agg(off("forecast_units").alias("forecast_error"), off("last_units").alias("last_week_error"))
