"""Customer segments and the sales forecast against plain computations over the same lines."""

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pytest

from bibcart.operators import forecast, segments
from bibcart.plans import purchase_jobs as pj

HABITS = """
SELECT customer_id, (max(max(epoch_us(sold_at))) OVER () - max(epoch_us(sold_at))) / 86400000000.0, count(DISTINCT basket_id), coalesce(sum(amount), 0)
FROM (SELECT DISTINCT ON (line_id) * FROM read_parquet('{}/purchase_lines.parquet')) WHERE customer_id IS NOT NULL GROUP BY customer_id"""


def cost(points, labels):
    return sum(((points[labels == x] - points[labels == x].mean(0)) ** 2).sum() for x in set(labels.tolist()))


def plain_k_means(points, rng):
    centers = points[rng.choice(len(points), 5, replace=False)]
    for _ in range(100):
        labels = ((points[:, None] - centers) ** 2).sum(2).argmin(1)
        centers = np.array([points[labels == i].mean(0) if (labels == i).any() else centers[i] for i in range(5)])
    return cost(points, labels)


def test_segments_are_near_the_best_division(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    found = {r.customer_id: r for r in pj.customer_segments(spark, root).collect()}
    wanted = duckdb.sql(HABITS.format(root)).fetchall()
    assert len(found) == len(wanted)
    for customer, *values in wanted:
        assert [found[customer][v] for v in segments.VALUES] == pytest.approx(values)
    points = np.log1p(np.maximum(np.array([w[1:] for w in wanted], float), 0))
    points = (points - points.mean(0)) / points.std(0)
    labels = np.array([found[w[0]].segment for w in wanted])
    rng = np.random.default_rng(1)
    assert cost(points, labels) <= 1.05 * min(plain_k_means(points, rng) for _ in range(20))
    means = [np.mean([w[3] for w, x in zip(wanted, labels) if x == i]) for i in range(1, 6)]
    assert means == sorted(means, reverse=True)


def test_few_or_equal_customers(spark):
    schema = "customer_id long, recency_days double, n_baskets long, amount_total double"
    assert segments.segment_customers(spark.createDataFrame([], schema)).count() == 0
    equal = segments.segment_customers(spark.createDataFrame([(i, 2.0, 1, -3.0) for i in range(4)], schema)).collect()
    assert [r.segment for r in equal] == [1] * 4
    two = segments.segment_customers(spark.createDataFrame([(1, 0.0, 9, 50.0), (2, 80.0, 1, 2.0), (3, 80.0, 1, 2.0)], schema)).collect()
    assert {r.customer_id: r.segment for r in two} == {1: 1, 2: 2, 3: 2}


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_forecast_beats_the_baseline(spark, data_dir, tmp_path, size):
    root = os.path.join(data_dir, size)
    rows = pj.forecast_brand_sales(spark, root, str(tmp_path / "out")).collect()
    daily = {(b, d): q for b, d, q in duckdb.sql(f"""
        SELECT trim(brand_code) b, CAST(epoch_ms(epoch_ms(sold_at)) AS DATE), sum(qty) FROM (SELECT DISTINCT ON (line_id) * FROM read_parquet('{root}/purchase_lines.parquet'))
        WHERE b NOT IN ('', '0') GROUP BY ALL""").fetchall()}
    end = max(day for _, day in daily) - dt.timedelta(28)
    brands = {b for b, day in daily if day <= end}
    assert {(r.brand_code, r.sale_date): r.actual for r in rows} == pytest.approx(
        {(b, end + dt.timedelta(i)): daily.get((b, end + dt.timedelta(i)), 0) for b in brands for i in range(1, 29)})
    recent = {b: sum(daily.get((b, end - dt.timedelta(i)), 0) for i in range(28)) / 28 for b in brands}
    errors = spark.read.parquet(str(tmp_path / "out" / "errors")).first()
    assert errors.baseline == pytest.approx(sum((recent[r.brand_code] - r.actual) ** 2 for r in rows))
    assert errors.predicted == pytest.approx(sum((r.predicted - r.actual) ** 2 for r in rows)) and errors.predicted <= errors.baseline
    coming = spark.read.parquet(str(tmp_path / "out" / "next"))
    assert coming.count() == 28 * len({b for b, _ in daily}) and coming.selectExpr("min(sale_date)").first()[0] == end + dt.timedelta(29)


def test_short_history_gives_the_baseline(spark):
    day = dt.date(2024, 5, 1)
    daily = spark.createDataFrame([("a", day, 56.0), ("b", day + dt.timedelta(3), 5.0)], "brand_code string, sale_date date, qty double")
    rows = forecast.forecast_sales(daily, day).collect()
    assert len(rows) == 28 and all(r.brand_code == "a" and math.isclose(r.predicted, 2) and r.baseline == 2 for r in rows)
