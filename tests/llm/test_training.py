"""The toxicity model is trained in a task, so the driver holds neither the sample nor the training."""

import os

from bibcart.llm import toxicity


def test_toxicity_model_is_trained_outside_the_driver(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"word{i % 3} text") for i in range(20)], "doc_id long, text string")
    monkeypatch.setattr(toxicity, "_fitted", lambda terms, rows, labels, share: (os.getpid(), len(rows)))
    process, rows = toxicity.train_on_labels(docs, docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as toxic"))
    assert process != os.getpid() and rows == 20
