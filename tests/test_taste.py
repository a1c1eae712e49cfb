"""The trained purchase model against the popular-products baseline, stored and loaded again."""

import os

from bibcart.operators import taste
from bibcart.plans import purchase_jobs as pj


def test_learned_rates_reach_the_baseline_and_need_no_second_training(spark, data_dir, tmp_path, monkeypatch):
    root = os.path.join(data_dir, "sf0.01")
    first = {r.customer_id: r for r in pj.learned_purchase_hit_rates(spark, root, str(tmp_path / "model"), str(tmp_path / "first")).collect()}
    means = spark.read.parquet(str(tmp_path / "first" / "means")).first()
    assert means.mean_rate >= means.baseline_mean_rate > 0

    split = pj.holdout_split(spark, root).select("line_id", "customer_id", "split").join(
        pj.dedupe_purchase_lines(spark, root).selectExpr("line_id", "trim(product_code) item"), "line_id").collect()
    known, test = {r.item for r in split if r.split == "train"}, {}
    for r in split:
        if r.split == "test":
            test.setdefault(r.customer_id, []).append(r.item)
    assert first.keys() == test.keys()
    for customer, items in test.items():
        row = first[customer]
        assert len(set(row.predicted)) == len(row.predicted) <= row.n_test == len(items) and known.issuperset(row.predicted)
        assert row.n_hits == len(set(items) & set(row.predicted)) and abs(row.rate - 100 * row.n_hits / len(items)) < 1e-9

    monkeypatch.setattr(taste, "train_taste_model", None)
    again = pj.learned_purchase_hit_rates(spark, root, str(tmp_path / "model"), str(tmp_path / "second"), train=False)
    assert {r.customer_id: r for r in again.collect()} == first
