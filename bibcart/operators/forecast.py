"""Forecasts of daily brand sales, four weeks ahead.

A brand's next four weeks are a weighted sum of its mean daily sales over the last 4, 12 and 52 weeks. The weights are
learned over all brands from earlier four-week periods, each predicted from what came before it. Sales
are then dealt over the days of the week as all brands sold on them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibcart.functions.dates import utc_date
from bibcart.operators.purchases import dedupe_lines, item_expr
from bibcart.session import stored

#: Days of a period, and how many periods each mean covers.
PERIOD, SPANS = 28, (1, 3, 13)
#: Earlier periods that the weights are learned from.
LEARNED_PERIODS = 13


def daily_brand_sales(lines: DataFrame) -> DataFrame:
    """Sum of quantities per brand and UTC date, returns being negative: brand_code, sale_date, qty."""
    rows = dedupe_lines(lines.select("line_id", "brand_code", "sold_at", "qty"))
    return (rows.select(item_expr("brand").alias("brand_code"), utc_date("sold_at").alias("sale_date"), "qty").where("brand_code is not null")
            .groupBy("brand_code", "sale_date").agg(F.coalesce(F.sum("qty"), F.lit(0.0)).cast("double").alias("qty")))


def forecast_sales(daily: DataFrame, last_day: dt.date) -> DataFrame:
    """Predicted sales for every brand sold until ``last_day`` on each of the 28 days after it, learned until then.

    Columns: brand_code, sale_date, predicted, baseline (the brand's mean daily sales over the last 28 days). With
    too little history to learn from, the prediction is the baseline.
    """
    past = daily.where(F.col("sale_date") <= F.lit(last_day))
    # Period 0 ends on the last day, period 1 lies before it and so on.
    periods = stored(past.groupBy("brand_code", F.floor(F.datediff(F.lit(last_day), "sale_date") / PERIOD).cast("int").alias("period"))
                     .agg((F.sum("qty") / PERIOD).alias("mean")), "brand-periods")
    oldest = periods.agg(F.max("period")).first()[0] or 0
    ages = F.sequence(F.lit(0), F.least(F.col("period"), F.lit(LEARNED_PERIODS)))
    names = [f"mean_{span}" for span in SPANS]
    known = (periods.select("brand_code", "period", "mean", F.explode(ages).alias("start")).groupBy("brand_code", "start")
             .agg(*[F.coalesce(F.sum(F.when(F.col("period") < F.col("start") + span, F.col("mean"))), F.lit(0.0)).alias(name) for span, name in zip(SPANS, names)])
             .select("brand_code", "start", *[(F.col(name) / F.least(F.lit(span), F.lit(oldest + 1) - F.col("start"))).alias(name) for span, name in zip(SPANS, names)]))
    after = periods.select("brand_code", (F.col("period") + 1).alias("start"), F.col("mean").alias("next"))
    examples = stored(known.where("start > 0").join(after, ["brand_code", "start"], "left").fillna(0.0, ["next"]), "forecast-examples")
    weights = [1.0] + [0.0] * (len(SPANS) - 1)
    if not examples.isEmpty():
        vectors = VectorAssembler(inputCols=names, outputCol="features").transform(examples)
        weights = LinearRegression(labelCol="next", fitIntercept=False, standardization=False, regParam=1e-6).fit(vectors).coefficients.tolist()
    weekdays = past.groupBy(F.weekday("sale_date").alias("weekday")).agg(F.sum("qty").alias("qty")).collect()  # at most seven rows
    total = sum(row["qty"] for row in weekdays)
    share = {row["weekday"]: 7 * row["qty"] / total if total > 0 else 1.0 for row in weekdays}
    factors = [(last_day + dt.timedelta(days), share.get((last_day + dt.timedelta(days)).weekday(), 0.0) if oldest else 1.0) for days in range(1, PERIOD + 1)]
    days = F.array(*[F.struct(F.lit(day).alias("day"), F.lit(float(factor)).alias("factor")) for day, factor in factors])
    level = sum((F.lit(weight) * F.col(name) for weight, name in zip(weights, names)), F.lit(0.0))
    return (known.where("start = 0").select("brand_code", level.alias("level"), F.col(names[0]).alias("baseline"), F.explode(days).alias("on"))
            .select("brand_code", F.col("on.day").alias("sale_date"), (F.col("level") * F.col("on.factor")).alias("predicted"), "baseline"))
