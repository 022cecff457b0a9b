"""Jobs over the CSV export: parsing, validation, publishing and fixed-model scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfit.functions.json_codec import encode_record
from streamfit.functions.linalg import feature_array, linear_prediction
from streamfit.operators.records import no_null_field, normalized_fields
from streamfit.session import work_path
from streamfit.sources.csv import typed_cells
from streamfit.sources.tables import read_table
from streamfit.spec import FIXED_INTERCEPT, FIXED_WEIGHTS, VEHICLE, FeatureSpec

HISTORY_TABLE = "vehicle_history"


def history_cells(spark: SparkSession, root: str) -> DataFrame:
    """The stored export lines: file_name, line_no and eleven text cells."""
    return read_table(spark, root, HISTORY_TABLE, spread=True)


def parse_cells(cells: DataFrame, spec: FeatureSpec = VEHICLE) -> DataFrame:
    """Type every cell by name; unreadable cells become null, nothing is dropped.

    The typed record is flattened through a generator, so a later filter on
    the typed fields cannot be pushed into the parse and each cell is parsed once.
    """
    typed = cells.select("file_name", "line_no", F.struct(*typed_cells(spec)).alias("__record"))
    return typed.select("file_name", "line_no", F.inline(F.array("__record")))


def parse_history_csv(spark: SparkSession, root: str) -> DataFrame:
    """Every stored line typed with the fixed record schema."""
    return parse_cells(history_cells(spark, root))


def history_training_rows(spark: SparkSession, root: str, spec: FeatureSpec = VEHICLE) -> DataFrame:
    """Parsed lines with all eleven fields non-null (in export order: file_name, line_no)."""
    return parse_history_csv(spark, root).filter(no_null_field(spec))


def history_row_count(spark: SparkSession, root: str) -> DataFrame:
    """The number of stored data lines, header repeats and empty lines included."""
    return history_cells(spark, root).agg(F.count("*").alias("n_rows"))


def history_file_summary(spark: SparkSession, root: str, spec: FeatureSpec = VEHICLE) -> DataFrame:
    """Per export file: lines, training rows, header repeats, empty lines, exact repeats, line range.

    Exact repeats are counted from groups of identical raw lines (nulls equal),
    pre-aggregated per file, so a line repeated very often never sits whole in one task.
    """
    cells = history_cells(spark, root)
    parsed = cells.select("file_name", "line_no", *[F.col(n) for n in spec.fields],
                          *[c.alias("__p_" + n) for c, n in zip(typed_cells(spec), spec.fields)])
    header = None
    empty = None
    training = None
    for n in spec.fields:
        h = F.coalesce(F.col(n) == F.lit(n), F.lit(False))
        e = F.col(n).isNull()
        p = F.col("__p_" + n).isNotNull()
        header = h if header is None else header & h
        empty = e if empty is None else empty & e
        training = p if training is None else training & p
    per_line = parsed.select("file_name", "line_no", *spec.fields, header.alias("h"), empty.alias("e"),
                             training.alias("tr"))
    per_text = (per_line.groupBy("file_name", *spec.fields)
                .agg(F.count("*").alias("n"), F.sum(F.col("h").cast("long")).alias("h"),
                     F.sum(F.col("e").cast("long")).alias("e"), F.sum(F.col("tr").cast("long")).alias("tr"),
                     F.min("line_no").alias("lo"), F.max("line_no").alias("hi")))
    return (per_text.groupBy("file_name")
            .agg(F.sum("n").alias("n_lines"), F.sum("tr").alias("n_training"), F.sum("h").alias("n_header"),
                 F.sum("e").alias("n_empty"), F.sum(F.col("n") - 1).alias("n_repeats"),
                 F.min("lo").alias("first_line"), F.max("hi").alias("last_line")))


def history_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every stored line as a keyless JSON message value (null cells as JSON null)."""
    return parse_history_csv(spark, root).select("file_name", "line_no", encode_record().alias("value"))


def publish_history_to_topic(spark: SparkSession, root: str) -> DataFrame:
    """The messages published for the export, one per stored line, none filtered.

    `sources.kafka.write_kafka` sends them to a broker; this job returns the
    payloads that would be sent.
    """
    return history_messages(spark, root)


def export_history_ndjson(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the export as newline-delimited JSON text files; returns the lines written.

    Lines are written one folder per export file, in line order; a large file
    is spread over several tasks, each writing a contiguous run of its lines.
    """
    from streamfit.sources.text import write_ndjson
    lines = history_messages(spark, root).withColumnRenamed("value", "line")
    path = out or work_path(spark, "history-ndjson")
    write_ndjson(lines, path, order=("file_name", "line_no"), partition_by=("file_name",))
    return lines


def score_fixed_model(rows: DataFrame, spec: FeatureSpec = VEHICLE) -> DataFrame:
    return rows.select("file_name", "line_no", F.col(spec.label).alias("label"),
                       linear_prediction(feature_array(spec), FIXED_WEIGHTS, FIXED_INTERCEPT,
                                         spec.n_features).alias("prediction"))


def score_history_fixed_model(spark: SparkSession, root: str) -> DataFrame:
    """Every history training row scored by the fixed model: label and prediction."""
    return score_fixed_model(history_training_rows(spark, root))


def batch_rmse_fixed_model(spark: SparkSession, root: str) -> DataFrame:
    """The fixed model's RMSE per export file, each file taken as one batch."""
    scored = score_history_fixed_model(spark, root)
    return (scored.groupBy("file_name")
            .agg(F.count("*").alias("n_rows"),
                 F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("label"), 2))).alias("rmse")))


def reconcile_topic_with_history(spark: SparkSession, root: str, spec: FeatureSpec = VEHICLE) -> DataFrame:
    """Distinct topic records that equal no history training row, with counts and first time.

    Both sides are reduced to distinct records before the anti join, so hot
    records are combined map-side and each side shuffles once.
    """
    from streamfit.plans.topic import topic_training_rows
    topic_records = (topic_training_rows(spark, root, ("timestamp",), spec)
                     .select(*normalized_fields(spec), "timestamp")
                     .groupBy(*spec.fields)
                     .agg(F.count("*").alias("n_messages"), F.min("timestamp").alias("first_timestamp")))
    history_records = (history_training_rows(spark, root, spec).select(*normalized_fields(spec))
                       .distinct())
    return topic_records.join(history_records, list(spec.fields), "left_anti")


def history_examples(spark: SparkSession, root: str, spec: FeatureSpec = VEHICLE,
                     center=None, scale=None) -> DataFrame:
    """History training rows as (file_name, line_no, features, label)."""
    rows = history_training_rows(spark, root, spec)
    return rows.select("file_name", "line_no", feature_array(spec, center, scale).alias("features"),
                       F.col(spec.label).alias("label"))




def _cell_sql(name: str, flag: bool) -> str:
    s = f"trim({name}, ' \t')"
    if flag:
        return f"CASE lower({s}) WHEN 'true' THEN true WHEN 'false' THEN false END AS {name}"
    return (f"CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({s} AS DOUBLE) END AS {name}")


# DuckDB: every stored line typed by the cell rules.
PARSE_HISTORY_CSV_SQL = (
    "SELECT file_name, line_no, "
    + ", ".join(_cell_sql(n, n in VEHICLE.flags) for n in VEHICLE.fields)
    + " FROM vehicle_history")

_TRAINING_SQL = ("SELECT * FROM (" + PARSE_HISTORY_CSV_SQL + ") WHERE "
                 + " AND ".join(f"{n} IS NOT NULL" for n in VEHICLE.fields))

# DuckDB: count of stored data lines.
HISTORY_ROW_COUNT_SQL = "SELECT count(*) AS n_rows FROM vehicle_history"

# DuckDB: per-file line statistics.
HISTORY_FILE_SUMMARY_SQL = (
    "WITH p AS (" + PARSE_HISTORY_CSV_SQL.replace("SELECT file_name, line_no, ", "SELECT file_name AS f, line_no AS l, ")
    + "), r AS (SELECT *, " + " AND ".join(f"{n} IS NOT DISTINCT FROM '{n}'" for n in VEHICLE.fields) + " AS h, "
    + " AND ".join(f"{n} IS NULL" for n in VEHICLE.fields) + " AS e, "
    + "row_number() OVER (PARTITION BY file_name, " + ", ".join(VEHICLE.fields) + " ORDER BY line_no) AS k "
    "FROM vehicle_history) "
    "SELECT r.file_name, count(*) AS n_lines, "
    "sum(CASE WHEN " + " AND ".join(f"p.{n} IS NOT NULL" for n in VEHICLE.fields) + " THEN 1 ELSE 0 END) AS n_training, "
    "sum(h::INT) AS n_header, sum(e::INT) AS n_empty, sum(CASE WHEN k > 1 THEN 1 ELSE 0 END) AS n_repeats, "
    "min(r.line_no) AS first_line, max(r.line_no) AS last_line "
    "FROM r JOIN p ON p.f = r.file_name AND p.l = r.line_no GROUP BY r.file_name")

_FIXED = " + ".join(
    [f"{w} * {n}" for w, n in zip(FIXED_WEIGHTS[:5], VEHICLE.numeric)]
    + [f"{w} * {n}::DOUBLE" for w, n in zip(FIXED_WEIGHTS[5:], VEHICLE.flags)]) + f" + {FIXED_INTERCEPT}"

# DuckDB: the fixed model on every history training row.
SCORE_HISTORY_FIXED_MODEL_SQL = (
    f"SELECT file_name, line_no, CO2_Emissions AS label, {_FIXED} AS prediction FROM (" + _TRAINING_SQL + ")")

# DuckDB: fixed-model RMSE per export file.
BATCH_RMSE_FIXED_MODEL_SQL = (
    "SELECT file_name, count(*) AS n_rows, sqrt(avg(pow(prediction - label, 2))) AS rmse FROM ("
    + SCORE_HISTORY_FIXED_MODEL_SQL + ") GROUP BY file_name")
