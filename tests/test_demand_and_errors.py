"""Demand forecasts, concentrations of errors and outlier rows, worked out by hand.  All rows are made up for the tests."""

import datetime as dt

from test_operators import landed

from tillroll.operators import demand, profiling, validation
from tillroll.schema import NUMERIC_COLUMNS

AS_OF = dt.date(2025, 1, 1)


def test_forecast_is_the_mean_of_the_weeks_known(spark):
    """Tea sells 8 a week for twelve weeks, then 4; ink is first sold in the last week; a sale from as_of on is left out."""
    day = lambda weeks_back: AS_OF - dt.timedelta(7 * weeks_back)
    rows = [("tea", day(w), 8.0 if w > 4 else 4.0) for w in range(1, 17)] + [("ink", AS_OF - dt.timedelta(1), 3.0), ("tea", AS_OF, 1000.0)]
    out = demand.forecast_units(spark.createDataFrame(rows, "p string, d date, n double"), "p", "d", "n", AS_OF)
    got = {(r.product_type, (r.week_start - AS_OF).days // 7): (r.actual_units, r.forecast_units) for r in out.collect()}
    want = {("tea", w): (4.0, 8.0) if w < 0 else (None, 6.0) for w in range(-4, 4)}
    want |= {("ink", w): (3.0 if w == -1 else 0.0, 0.0) if w < 0 else (None, 3.0) for w in range(-4, 4)}
    assert got == want
    assert tuple(demand.forecast_errors(out).first()) == (19.0, 19.0)


def test_errors_by_category(spark):
    rows = [("Cash", f"n{i}", ["Invalid Date"] if i < 3 else []) for i in range(50)] + [("Card", f"m{i}", []) for i in range(99)] + [(None, "x", ["Invalid Date", "Missing values"])]
    validated = spark.createDataFrame(rows, "Payment_Method string, Name string, _errors array<string>")
    out = validation.error_hotspots(validated, ["Payment_Method", "Name"], fewer_than=100).collect()
    assert [tuple(r)[:6] for r in out] == [("Payment_Method", "Cash", "Invalid Date", 50, 3, 6.0)]
    assert abs(out[0].lift - 0.06 / (4 / 150)) < 1e-12
    assert validation.error_hotspots(validated.limit(0), ["Name"]).count() == 0


def test_each_measure_has_outlier_rows(spark):
    out = profiling.iqr_outliers(landed(spark, [{"Ratings": None}, {"Ratings": "?"}])).collect()
    assert [(r.column, r.k) for r in out] == [(c, k) for c in NUMERIC_COLUMNS for k in (1.5, 3.0)]
    assert [r.outliers for r in out if r.column == "Ratings"] == [0, 0]
