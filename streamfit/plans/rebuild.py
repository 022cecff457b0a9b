"""A model retrained on repaired data, which has to earn its place against the one trained on data as received."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfit.functions.linalg import feature_array, linear_prediction
from streamfit.functions.timefn import utc_day
from streamfit.operators.records import is_training_row
from streamfit.operators.sgd import SGDSettings, fit_by_key
from streamfit.operators.store import ModelStore, replace_text_file, write_atomically
from streamfit.plans.history import history_examples
from streamfit.plans.repairs import mark_implausible, read_messages
from streamfit.plans.topic import topic
from streamfit.session import work_path
from streamfit.spec import VEHICLE, FeatureSpec

#: Export rows come first, by file and line, then messages by time and place in the topic.
ORDER = ("from_topic", "file_name", "line_no", "timestamp", "partition", "offset")
RECEIVED, CLEANED = "received", "cleaned"


def training_data(spark: SparkSession, root: str, base: str, spec: FeatureSpec = VEHICLE) -> DataFrame:
    """All rows to train on, in one table under `base`; its part `cleaned=true` is the cleaned training data.

    `received` rows came in a form that can be trained on. `cleaned` are those of them whose label is plausible, and
    repaired messages.
    """
    def rows(df: DataFrame, from_topic: bool, features: Column, label: str, received: Column, cleaned: Column) -> DataFrame:
        none = {"file_name": F.lit(""), "line_no": F.lit(0), "timestamp": F.timestamp_seconds(F.lit(0)), "partition": F.lit(0), "offset": F.lit(0)}
        types = {"file_name": "string", "line_no": "long", "timestamp": "timestamp", "partition": "int", "offset": "long"}
        places = [(F.col(c) if c in df.columns else none[c]).cast(t).alias(c) for c, t in types.items()]
        return df.select(F.lit(from_topic).alias("from_topic"), *places, features.alias("features"),
                         F.col(label).cast("double").alias("label"), received.alias(RECEIVED), cleaned.alias(CLEANED))

    write_atomically(history_examples(spark, root, spec), f"{base}/history")
    history = mark_implausible(spark.read.parquet(f"{base}/history"), spec.n_features)
    messages = read_messages(topic(spark, root), spec).where(is_training_row(spec))
    everything = (rows(history, False, F.col("features"), "label", F.lit(True), F.col("removed_in_round").isNull())
                  .unionByName(rows(messages, True, feature_array(spec), spec.label, F.col("received"), F.lit(True))))
    everything.write.partitionBy(CLEANED).parquet(f"{base}/training")
    return spark.read.schema(everything.schema).parquet(f"{base}/training")


def rebuild_model_from_cleaned_data(spark: SparkSession, root: str, spec: FeatureSpec = VEHICLE) -> DataFrame:
    """Train on the export and topic as received and again on cleaned data, and test both on the topic's last day.

    Neither model sees that day. Both are committed to a store; `served.json` beside it names the model to serve, which
    is the one trained on data as received unless the rebuilt one has the lower error.
    """
    schema = "data string, n_rows long, test_rows long, test_rmse double, weights array<double>, intercept double"
    base = work_path(spark, "rebuilt-model")
    data, day = training_data(spark, root, base, spec), utc_day(F.col("timestamp"))
    last = data.where(f"from_topic AND {RECEIVED}").agg(F.max(day)).first()[0]
    if last is None:
        return spark.createDataFrame([], schema)
    sets = F.array_compact(F.array(*[F.when(F.col(name), F.lit(name)) for name in (RECEIVED, CLEANED)]))
    rows = data.where(~F.col("from_topic") | (day < F.lit(last))).select(*ORDER, "features", "label", F.explode(sets).alias("data"))
    models = fit_by_key(rows, key_col="data", order_cols=ORDER, n_features=spec.n_features)
    trained = {} if models is None else {m["key"]: m for m in models.collect()}
    untrained = {"n_rows": 0, "rmse": 0.0, "weights": [0.0] * spec.n_features, "intercept": 0.0}
    both = {name: trained[name].asDict() if name in trained else untrained for name in (RECEIVED, CLEANED)}

    error = {name: linear_prediction(F.col("features"), m["weights"], m["intercept"], spec.n_features) - F.col("label") for name, m in both.items()}
    tested = data.where(F.col("from_topic") & F.col(RECEIVED) & (day == F.lit(last))).agg(
        F.count(F.lit(1)).alias("n"), *[F.sqrt(F.avg(e * e)).alias(name) for name, e in error.items()]).first()
    store, s = ModelStore(spark, f"{base}/store"), SGDSettings()
    for number, (name, m) in enumerate(both.items()):
        version = store.commit(query_id=name, batch=number, n_rows=m["n_rows"], rmse=m["rmse"], weights=m["weights"], intercept=m["intercept"],
                               rows_seen=m["n_rows"], eta0=s.eta0, power_t=s.power_t, alpha=s.alpha)
        if name == RECEIVED or tested[CLEANED] < tested[RECEIVED]:
            replace_text_file(spark, json.dumps({"version": version, "data": name, "test_rmse": tested[name]}), f"{base}/served.json")
    return spark.createDataFrame([(name, m["n_rows"], tested["n"], tested[name], m["weights"], m["intercept"]) for name, m in both.items()], schema)
