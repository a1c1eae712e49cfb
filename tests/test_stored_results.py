"""What jobs store beside their result: table versions, final minutes, mean rates; and dates in any session time zone."""

import csv
import glob
import os

import pytest
from bibcart.plans import purchase_jobs, trade_text_jobs


@pytest.mark.parametrize("job", [purchase_jobs.purchase_rule_hit_rates, trade_text_jobs.rule_hit_rates])
def test_the_mean_rate_lies_beside_the_report(spark, small_root, tmp_path, job):
    path = str(tmp_path / "report")
    rates = job(spark, small_root, **({"level": "brand"} if job is trade_text_jobs.rule_hit_rates else {}), csv_path=path)
    known = [row.rate for row in rates.collect() if row.rate is not None]
    with open(glob.glob(f"{path}-mean/*.csv")[0], encoding="utf-8") as file:
        mean, = csv.DictReader(file)
    assert int(mean["n_customers"]) == len(known) and float(mean["mean_rate"]) == pytest.approx(sum(known) / len(known))
    with open(glob.glob(f"{path}/*.csv")[0], encoding="utf-8") as file:
        assert next(csv.reader(file)) == ["vip", "type", "correct rate"]
