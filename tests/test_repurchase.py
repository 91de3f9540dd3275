"""Chances of another purchase.  All purchases are made up for the tests."""

import datetime as dt
import random

from tillroll.operators import repurchase

AS_OF = dt.date(2025, 1, 1)
TEST_DATE = dt.date(2024, 11, 2)
SCHEMA = "customer bigint, day date"


def chances(spark, rows):
    return repurchase.repurchase_chances(spark.createDataFrame(rows, SCHEMA), "customer", "day", AS_OF)


def steady_and_lost(seed=1):
    """Half of the customers buy every three weeks up to the end of 2024, the others stopped at some time in early 2024."""
    draw = random.Random(seed)
    rows = []
    for customer in range(200):
        last = 0 if customer % 2 else draw.randrange(250, 330)
        rows += [(customer, AS_OF - dt.timedelta(back)) for back in range(1 + last + draw.randrange(20), 500, 21)]
    return rows


def test_steady_customers_rank_above_lost_ones(spark):
    out = chances(spark, steady_and_lost())
    accuracy = repurchase.accuracy(out).first()
    assert accuracy.ranked_right == 1.0
    assert accuracy.bought_share == 0.5 and abs(accuracy.mean_probability - 0.5) < 0.05
    rows = out.collect()
    assert {(r.scored_on, r.bought_again is None) for r in rows} == {(TEST_DATE, False), (AS_OF, True)}
    assert len(rows) == 400


def test_later_purchases_do_not_change_earlier_chances(spark):
    """Purchases from the test date on, nulls and dates from ``as_of`` on change no chance of the test date."""
    rows = steady_and_lost()
    before = [r for r in rows if r[1] < TEST_DATE]
    odd = [(None, TEST_DATE), (7, None), (8, AS_OF), (999, AS_OF + dt.timedelta(5))]
    at_test = lambda rows: {r.customer_id: round(r.probability, 9) for r in chances(spark, rows).filter(f"scored_on = '{TEST_DATE}'").collect()}
    assert at_test(rows + odd) == at_test(before)


def test_who_is_scored_and_whether_they_bought_again(spark):
    rows = [(1, dt.date(2024, 11, 1)), (1, dt.date(2024, 12, 31)), (2, dt.date(2024, 11, 1)), (3, TEST_DATE)]
    out = chances(spark, rows)
    got = sorted((r.scored_on, r.customer_id, r.bought_again) for r in out.collect())
    assert got == [(TEST_DATE, 1, True), (TEST_DATE, 2, False), (AS_OF, 1, None), (AS_OF, 2, None), (AS_OF, 3, None)]
    assert {r.probability for r in out.filter(f"scored_on = '{TEST_DATE}'").collect()} == {0.5}


def test_no_purchases(spark):
    out = chances(spark, [])
    assert out.count() == 0
    assert repurchase.accuracy(out).first().ranked_right is None
