"""The rebuilt model against plain loops over the same rows."""

import json

import pytest
from pyspark.sql import functions as F

from streamfit.functions.linalg import feature_array
from streamfit.plans import rebuild
from streamfit.plans.history import history_examples
from streamfit.plans.repairs import remove_implausible_history_rows, repair_rejected_messages
from tests.test_continuous import close, rmse, topic_rows, trained


def test_both_models_equal_plain_loops(spark, sf0001, monkeypatch, tmp_path):
    monkeypatch.setattr(rebuild, "work_path", lambda spark, name: str(tmp_path / name))
    got = {r["data"]: r for r in rebuild.rebuild_model_from_cleaned_data(spark, sf0001).collect()}
    removed = {(r["file_name"], r["line_no"]) for r in remove_implausible_history_rows(spark, sf0001).collect()}
    history = sorted(({"at": (r["file_name"], r["line_no"]), "x": r["features"], "y": r["label"]} for r in history_examples(spark, sf0001).collect()), key=lambda r: r["at"])
    messages = topic_rows(spark, sf0001)
    last = max(r["day"] for r in messages)
    stamps = spark.read.parquet(f"{sf0001}/feed_messages.parquet").select("partition", "offset", "timestamp")
    repaired = repair_rejected_messages(spark, sf0001).join(stamps, ["partition", "offset"]).select(
        "timestamp", "partition", "offset", feature_array().alias("x"), F.col("CO2_Emissions").alias("y"), F.date_format("timestamp", "yyyy-MM-dd").alias("day"))
    extra = [r.asDict() for r in repaired.collect()]
    assert removed and extra
    test = [r for r in messages if r["day"] == last]
    in_time = lambda rows: sorted((r for r in rows if r["day"] < last), key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
    for name, rows in (("received", history + in_time(messages)), ("cleaned", [r for r in history if r["at"] not in removed] + in_time(messages + extra))):
        theta = trained(rows)
        assert close(got[name], theta) and (got[name]["n_rows"], got[name]["test_rows"]) == (len(rows), len(test))
        assert got[name]["test_rmse"] == pytest.approx(rmse(test, theta))
    served = json.loads((tmp_path / "rebuilt-model" / "served.json").read_text())
    assert served["data"] == min(got, key=lambda name: (got[name]["test_rmse"], name == "cleaned"))
    assert spark.read.parquet(str(tmp_path / "rebuilt-model" / "training" / "cleaned=true")).count() > 0


def test_a_topic_without_training_rows_gives_no_result(spark, sf0001, tmp_path):
    for name in ("feed_messages", "vehicle_history"):
        table = spark.read.parquet(f"{sf0001}/{name}.parquet")
        (table.limit(0) if name == "feed_messages" else table).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert rebuild.rebuild_model_from_cleaned_data(spark, str(tmp_path)).count() == 0
