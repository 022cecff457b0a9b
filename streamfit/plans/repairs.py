"""Repairs of training data: messages in a wrong form, and export rows whose label can't be right."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamfit.functions.cells import flag_cell, number_cell
from streamfit.functions.json_codec import binary_to_text, encode_record, parse_object, strip_json_whitespace
from streamfit.functions.linalg import linear_prediction
from streamfit.operators.records import TEXT, decode_messages, is_training_row
from streamfit.operators.store import write_atomically
from streamfit.plans.history import history_examples
from streamfit.plans.topic import topic
from streamfit.session import work_path
from streamfit.spec import DEFAULT_ALPHA, VEHICLE, FeatureSpec

#: Any JSON object: its keys with values that know their own type.
ANY_OBJECT = T.MapType(T.StringType(), T.VariantType())
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def json_type(value: Column) -> Column:
    """The JSON type of a variant: number, string, boolean, null, object or array."""
    names = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array"}
    known = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])
    return F.coalesce(known[F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)], F.lit("number"))


def _unwrapped(text: Column) -> Column:
    """The keys and values of the record in `text`, taken out of one array or object that holds nothing else."""
    plain = strip_json_whitespace(F.regexp_replace(text, r"^[ \t\r\n]*\uFEFF", ""))
    listed = plain.startswith("[") & plain.endswith("]")
    top = F.array(parse_object(F.when(listed, F.regexp_replace(plain, r"^\[|\]\z", "")).otherwise(plain), ANY_OBJECT))

    def inner(fields: Column) -> Column:
        only = F.get(F.map_values(fields), F.lit(0))
        nested = ~listed & (F.size(fields) == 1) & (json_type(only) == "object")
        return F.map_entries(F.when(nested, F.try_variant_get(F.when(nested, only), "$", "map<string,variant>")).otherwise(fields))

    return F.get(F.transform(top, inner), F.lit(0))


def _known_entries(entries: Column, spec: FeatureSpec) -> Column:
    """The entries whose key is a record field in any case, each with that key in lower case and its value's type."""
    keyed = F.transform(entries, lambda e: F.struct(e["key"].alias("key"), F.translate(e["key"], UPPER, LOWER).alias("lower"), e["value"].alias("value")))
    known = F.filter(keyed, lambda e: e["lower"].isin(*[n.lower() for n in spec.fields]))
    return F.transform(known, lambda e: F.struct(e["key"].alias("key"), e["lower"].alias("lower"), e["value"].alias("value"), json_type(e["value"]).alias("kind")))


def _field(name: str, flag: bool) -> Column:
    """One record field from the column `entries`: by its exact key, else by the only one that differs in case."""
    similar = F.filter("entries", lambda e: e["lower"] == name.lower())
    # Held by an array, so that the search runs once however often its result is used.
    found = F.get(F.transform(F.array(similar), lambda own: F.when(F.size(own) == 1, own).otherwise(F.slice(F.filter(own, lambda e: e["key"] == name), -1, 1))), F.lit(0))

    def typed(entry: Column) -> Column:
        kind, text = entry["kind"], F.try_variant_get(entry["value"], "$", "string")
        number = F.when(kind == "number", F.try_variant_get(entry["value"], "$", "double"))
        if not flag:
            return F.when(kind == "string", number_cell(text)).otherwise(number)
        return F.when(kind.isin("string", "boolean"), flag_cell(text)).when(number == 1, F.lit(True)).when(number == 0, F.lit(False))

    return F.get(F.transform(found, typed), F.lit(0)).alias(name)


def read_messages(messages: DataFrame, spec: FeatureSpec = VEHICLE) -> DataFrame:
    """Every message with its text and fields, read once; `received` says whether it can be trained on as it came.

    The fields of the others are those that their text holds in a wrong form (see `repair_messages`).
    """
    places, received = ("partition", "offset", "timestamp", TEXT), F.col("received")
    decoded = decode_messages(messages, places[:3], spec, keep_text=True).withColumn("received", is_training_row(spec))
    # The generators keep later steps from parsing the text again for each field.
    unwrapped = decoded.select("*", F.when(~received, _unwrapped(F.col(TEXT))).alias("raw")).select(*places, "received", *spec.fields, F.explode_outer(F.array("raw")).alias("raw"))
    known = unwrapped.select(*places, "received", *spec.fields, F.explode_outer(F.array(_known_entries(F.col("raw"), spec))).alias("entries"))
    mended = F.struct(*[_field(n, False) for n in spec.measures], *[_field(n, True) for n in spec.flags])
    record = F.when(received, F.struct(*spec.fields)).otherwise(mended)
    return known.select(*places, "received", record.alias("record")).select(*places, "received", F.inline(F.array("record")))


def repair_messages(messages: DataFrame, spec: FeatureSpec = VEHICLE) -> DataFrame:
    """Every message that can't be trained on, with the fields that its text holds in a wrong form.

    Repaired are a byte-order mark, one array or object around the record, the case of keys, values
    in quotes and flags given as 0 or 1. `repaired` says whether this makes a training row. Then `value` is the
    record as a well-formed message, otherwise the text as it came.
    """
    repaired = is_training_row(spec)
    return read_messages(messages, spec).where("NOT received").select("partition", "offset", "timestamp", F.when(repaired, encode_record(spec)).otherwise(F.col(TEXT)).alias("value"),
                         *spec.fields, repaired.alias("repaired"))


def repair_rejected_messages(spark: SparkSession, root: str, spec: FeatureSpec = VEHICLE) -> DataFrame:
    """The topic's rejected messages that could be repaired.

    One table is written: its part `repaired=true` holds messages ready to be published again, the other
    part is the quarantine.
    """
    path = work_path(spark, "repaired-messages")
    repair_messages(topic(spark, root), spec).write.partitionBy("repaired").parquet(path)
    return spark.read.schema(T.StructType([T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
                                           *spec.record_schema().fields, T.StructField("repaired", T.BooleanType())])
                             ).parquet(path).where("repaired").select("partition", "offset", *spec.fields)


def inventory_topic_fields(spark: SparkSession, root: str) -> DataFrame:
    """Every top-level key that messages carry, by JSON type: messages, first and last time.

    Shows keys that are new, renamed or of another type, which the fixed schema drops without a word.
    """
    fields = F.map_entries(parse_object(binary_to_text(F.col("value")), ANY_OBJECT))
    kinds = F.array_distinct(F.transform(fields, lambda e: F.struct(e["key"].alias("field"), json_type(e["value"]).alias("json_type"))))
    return (topic(spark, root).select("timestamp", F.inline(kinds)).groupBy("field", "json_type")
            .agg(F.count(F.lit(1)).alias("n_messages"), F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp")))


def _kept_rows(examples: DataFrame, n_features: int, models: list[tuple[np.ndarray, float, float]]) -> tuple[int, np.ndarray]:
    """The number of rows that none of `models` (weights, intercept, largest error) removes, and the triangular factor of their matrix (1, x, y)."""
    def run(batches):
        n, factor = 0, np.zeros((0, n_features + 2))
        for batch in batches:
            x = batch["features"].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), n_features)
            y = batch["label"].to_numpy(zero_copy_only=False)
            kept = np.ones(len(y), bool)
            for weights, intercept, bound in models:
                # Added up in the order of `linear_prediction`, so that both judge a row alike to the last bit.
                expected = x[:, 0] * weights[0]
                for i in range(1, n_features):
                    expected = expected + x[:, i] * weights[i]
                kept &= ~(np.abs(expected + intercept - y) > bound)
            if kept.any():
                n += int(kept.sum())
                factor = np.linalg.qr(np.vstack([factor, np.column_stack([np.ones(len(y)), x, y])[kept]]), mode="r")
        if n:
            yield pa.RecordBatch.from_pydict({"n": [n], "factor": [factor.ravel().tolist()]})

    parts = examples.select("features", F.col("label").cast("double").alias("label")).mapInArrow(run, "n long, factor array<double>").collect()
    rows = [np.reshape(p["factor"], (-1, n_features + 2)) for p in parts]
    return sum(p["n"] for p in parts), np.linalg.qr(np.vstack(rows), mode="r") if rows else np.zeros((0, n_features + 2))


def mark_implausible(examples: DataFrame, n_features: int, limit: float = 5.0, alpha: float = DEFAULT_ALPHA) -> DataFrame:
    """`examples` with `expected` and `removed_in_round`, which is null for rows whose label fits the others.

    Each round fits a linear model with a small penalty on its weights to the rows kept so far, and removes
    those whose error exceeds `limit` times the root mean squared error. It ends when none does. `expected`
    is the last model's prediction. A round reads the rows once; only a small triangular matrix leaves each task,
    which holds the means and covariances and gives any linear model's error.
    """
    models: list[tuple[np.ndarray, float, float]] = []
    n, factor = _kept_rows(examples, n_features, models)
    if n == 0:
        return examples.select("*", F.lit(None).cast("double").alias("expected"), F.lit(None).cast("int").alias("removed_in_round"))
    while True:
        means, spread = factor[0, 1:] / factor[0, 0], factor[1:, 1:]
        cov = spread.T @ spread / n
        weights = np.linalg.solve(cov[:-1, :-1] + alpha * np.eye(n_features), cov[:-1, -1])
        intercept = float(means[-1] - weights @ means[:-1])
        rmse = np.linalg.norm(factor @ np.concatenate([[intercept], weights, [-1.0]])) / np.sqrt(n)
        models.append((weights, intercept, float(limit * rmse)))
        left, factor = _kept_rows(examples, n_features, models)
        if left == n:
            break
        n = left
    expected = [linear_prediction(F.col("features"), w.tolist(), b, n_features) for w, b, _ in models]
    # The last model has removed nothing.
    removed = [F.when(F.abs(e - F.col("label")) > bound, F.lit(i)) for i, (e, (_, _, bound)) in enumerate(zip(expected[:-1], models), 1)]
    return examples.select("*", expected[-1].alias("expected"), F.coalesce(*removed, F.lit(None).cast("int")).alias("removed_in_round"))


def remove_implausible_history_rows(spark: SparkSession, root: str, spec: FeatureSpec = VEHICLE) -> DataFrame:
    """The export rows whose CO2 value contradicts the vehicle's other data; the others are written as a table to train on."""
    base = work_path(spark, "plausible-history")
    write_atomically(history_examples(spark, root, spec), f"{base}/examples")
    marked = mark_implausible(spark.read.parquet(f"{base}/examples"), spec.n_features)
    write_atomically(marked.where("removed_in_round is null").select("file_name", "line_no", "features", "label"), f"{base}/kept")
    return marked.where("removed_in_round is not null").select("file_name", "line_no", "label", "expected", "removed_in_round")
