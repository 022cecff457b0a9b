"""Landing in any offset order, strict JSON and numbers, model reloads and replaced metrics files."""

import pytest
from pyspark.sql import functions as F

from streamfit.functions.cells import number_cell
from streamfit.functions.json_codec import decode_record
from streamfit.session import work_path
from streamfit.spec import VEHICLE
from streamfit.streaming.landing import land_stream, read_landed
from streamfit.streaming.scoring import PinnedScorer, ScoringSink

# Made-up records for the tests.
RECORD = "{" + ", ".join([f'"{n}": 2.5' for n in VEHICLE.measures] + [f'"{n}": {"true" if i == 0 else "false"}' for i, n in enumerate(VEHICLE.flags)]) + "}"


def topic(spark, path, offsets, value=RECORD):
    rows = spark.range(1).select(F.explode(F.array(*map(F.lit, offsets)).cast("array<long>")).alias("offset"))
    rows.select(F.lit(None).cast("binary").alias("key"), F.lit(value).cast("binary").alias("value"), F.lit("t").alias("topic"), F.lit(0).alias("partition"), "offset",
                F.timestamp_micros(F.lit(1_780_000_000_000_000) + F.col("offset")).alias("timestamp"), F.lit(0).alias("timestampType")).coalesce(1).write.mode("append").parquet(path)


def stream(spark, path):
    return spark.readStream.schema(spark.read.parquet(path).schema).option("maxFilesPerTrigger", "1").parquet(path)


def test_offsets_land_once_in_any_order(spark):
    base = work_path(spark, "landing-test")
    for offsets in (range(50, 60), range(10, 20), range(15, 55, 5)):
        topic(spark, f"{base}/topic", list(offsets))
        land_stream(stream(spark, f"{base}/topic"), f"{base}/table", f"{base}/checkpoint")
    wanted = sorted({*range(50, 60), *range(10, 20), *range(15, 55, 5)})
    assert sorted(r.offset for r in read_landed(spark, f"{base}/table").collect()) == wanted
    land_stream(stream(spark, f"{base}/topic"), f"{base}/table", f"{base}/second-checkpoint")
    assert sorted(r.offset for r in read_landed(spark, f"{base}/table").collect()) == wanted


def test_a_topic_without_training_rows_lands_an_empty_table(spark):
    base = work_path(spark, "landing-test")
    topic(spark, f"{base}/topic", [1, 2], "{}")
    land_stream(stream(spark, f"{base}/topic"), f"{base}/table", f"{base}/checkpoint")
    assert read_landed(spark, f"{base}/table").count() == 0


@pytest.mark.parametrize("text,good", [(RECORD, True), (f" {RECORD}\n", True), (f"{RECORD} {RECORD}", False), (RECORD + "}", False), (f"{RECORD},{RECORD}", False),
                                       (f"{RECORD}] {RECORD}", False), (RECORD.replace('"', "'"), False), (RECORD.replace("2.5", "+INF"), False),
                                       (RECORD + ",null] {}", False), (RECORD + "] {}", False), (RECORD[:-1] + ', "note": "a ] b", "x": [NaN, {"y": []}]}', True)])
def test_only_one_json_object_is_a_record(spark, text, good):
    from streamfit.functions.json_codec import record_fields
    df = spark.createDataFrame([(text,)], "t string").withColumn("r", decode_record(F.col("t")))
    assert (df.select(*record_fields(F.col("r"), F.col("t"))).first()[0] == 2.5) is good


def test_a_line_break_after_a_number_is_no_number(spark):
    df = spark.createDataFrame([("2.4\n",), (" 2.4\t",)], "t string")
    assert [r[0] for r in df.select(number_cell(F.col("t"))).collect()] == [None, 2.4]


def test_reload_changes_a_running_stream(spark, sf0001):
    versions = spark.read.parquet(f"{sf0001}/model_versions.parquet")
    low, high = versions.agg(F.min("version"), F.max("version")).first()
    known, base = {"to": low}, work_path(spark, "scoring-test")
    scorer = PinnedScorer(lambda: versions.where(F.col("version") <= known["to"]))
    topic(spark, f"{base}/topic", [1])
    batch, sink = spark.read.parquet(f"{base}/topic"), ScoringSink(scorer, f"{base}/out")
    sink(batch, 0)
    known["to"] = high
    sink(batch, 1)
    scorer.reload()
    sink(batch, 2)
    assert [r.model_version for r in spark.read.parquet(f"{base}/out/batch=*").orderBy(F.input_file_name()).collect()] == [low, low, high]
