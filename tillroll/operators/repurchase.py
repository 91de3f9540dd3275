"""The chance that a customer buys again soon, learned from earlier purchases."""

from __future__ import annotations

import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import materialize

FEATURES = ["_often", "_recent"]


def _histories(purchases: DataFrame, customer: str, day: str, dates: list[datetime.date], days: int) -> DataFrame:
    """For each of ``dates`` and each customer known before it: what was known, and whether they bought in the ``days`` from it on."""
    known = purchases.filter(F.col(customer).isNotNull() & F.col(day).isNotNull())

    def seen(date: datetime.date):
        before, after = F.col(day) < F.lit(date), F.col(day).between(F.lit(date), F.lit(date + datetime.timedelta(days - 1)))
        return F.struct(
            F.lit(date).alias("scored_on"), F.count_if(before).alias("purchases"),
            F.max(F.when(before, F.col(day))).alias("_last"), (F.count_if(after) > 0).alias("bought_again"),
        )

    all_dates = known.groupBy(F.col(customer).alias("customer_id")).agg(F.array(*map(seen, dates)).alias("_seen"))
    rows = all_dates.select("customer_id", F.explode("_seen").alias("s")).select("customer_id", "s.*").filter("purchases > 0")
    rows = rows.withColumns({"_often": F.log("purchases"), "_recent": F.log1p(F.datediff("scored_on", "_last"))})
    return materialize(VectorAssembler(inputCols=FEATURES, outputCol="_features").transform(rows))


def repurchase_chances(purchases: DataFrame, customer: str, day: str, as_of: datetime.date, days: int = 60) -> DataFrame:
    """(scored_on, customer_id, probability, bought_again, purchases) for ``as_of`` and, as a test, ``days`` earlier.

    The chances of each date come from a logistic regression on how often and how recently customers had bought ``days``
    before it, and whether they then bought.  So nothing from the date on has a part in them.  Purchases from
    ``as_of`` on are errors and left out; ``bought_again`` is not known for that date.  Where there were no customers
    to learn from yet, the chance is one half.
    """
    dates = [as_of - datetime.timedelta(days * back) for back in (2, 1, 0)]
    histories = _histories(purchases.filter(F.col(day) < F.lit(as_of)), customer, day, dates, days)
    scored = []
    for earlier, date in zip(dates, dates[1:]):
        past = histories.filter(F.col("scored_on") == F.lit(earlier)).select("_features", F.col("bought_again").cast("double").alias("label"))
        now = histories.filter(F.col("scored_on") == F.lit(date))
        if past.isEmpty():
            chances = now.withColumn("probability", F.lit(0.5))
        else:
            model = LogisticRegression(featuresCol="_features", regParam=0.001).fit(past)
            chances = model.transform(now).withColumn("probability", vector_to_array("probability")[1])
        again = F.col("bought_again") if date < as_of else F.lit(None).cast("boolean")
        scored.append(chances.select("scored_on", "customer_id", "probability", again.alias("bought_again"), "purchases"))
    return scored[0].unionByName(scored[1])


def accuracy(chances: DataFrame) -> DataFrame:
    """How good the tested chances are, in one row.

    ``ranked_right`` is the share of pairs of a customer who bought again and one who did not in which the former had the higher
    chance (equal ones count half), ``ranked_by_purchases`` the same for their numbers of purchases; both are null unless there
    are customers of both kinds.  ``mean_probability`` should be near ``bought_share``.
    """
    known = chances.filter("bought_again IS NOT NULL").withColumns({
        "_label": F.col("bought_again").cast("double"), "_count": F.col("purchases").cast("double"),
    })
    means = known.agg(F.avg("probability").alias("mean_probability"), F.avg("_label").alias("bought_share"))
    both = 0 < (means.first()["bought_share"] or 0) < 1
    area = lambda score: BinaryClassificationEvaluator(rawPredictionCol=score, labelCol="_label", numBins=0).evaluate(known) if both else None
    return means.select(
        F.lit(area("probability")).cast("double").alias("ranked_right"), F.lit(area("_count")).cast("double").alias("ranked_by_purchases"), "*",
    )
