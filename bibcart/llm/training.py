"""Training outside the Spark driver."""

from __future__ import annotations

import pickle
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame


def fitted_in_task(sample: DataFrame, fit: Callable[[list[dict]], Any]) -> Any:
    """What ``fit`` makes of the rows of a bounded ``sample``, in no certain order.

    One task gathers the rows and trains, so the driver's memory holds neither sample nor training, only the model.
    """
    def run(batches):
        yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(fit([row for batch in batches for row in batch.to_pylist()]))]})

    model = sample.repartition(1).mapInArrow(run, "model binary").first()
    return pickle.loads(model["model"]) if model else fit([])
