"""Record operators: decode, classify, filter and assemble vehicle records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamfit.functions.json_codec import binary_to_text, decode_record, is_blank, record_fields
from streamfit.functions.linalg import all_finite, feature_array
from streamfit.spec import VEHICLE, FeatureSpec

TEXT = "__text"


def decode_text_column(df: DataFrame, text: Column, keep: Sequence[str],
                       spec: FeatureSpec = VEHICLE, keep_text: bool = False) -> DataFrame:
    """Decode a JSON text column into the record fields, parsing each value once.

    The parsed struct is flattened with `inline(array(...))`, a generator the
    optimizer does not inline into later filters, so the plan holds a single
    `from_json` however many fields later steps test.
    """
    staged = df.select(*[F.col(c) for c in keep], text.alias(TEXT))
    # Parsed before the generator, whose own expressions Spark doesn't compile.
    flat = staged.select(*keep, TEXT, decode_record(F.col(TEXT), spec).alias("__record")).select(*keep, TEXT, F.inline(F.array("__record")))
    fields = record_fields(F.struct(*[F.col(n) for n in spec.fields]), F.col(TEXT), spec)
    out = flat.select(*keep, *([TEXT] if keep_text else []), *fields)
    return out


def decode_messages(messages: DataFrame, keep: Sequence[str] = ("partition", "offset"),
                    spec: FeatureSpec = VEHICLE, keep_text: bool = False) -> DataFrame:
    """Decode topic messages (Kafka columns) into `keep` plus the record fields.

    The value bytes are read as UTF-8 (invalid sequences replaced). With
    `keep_text` the text stays available as column `__text`.
    """
    return decode_text_column(messages, binary_to_text(F.col("value")), keep, spec, keep_text)


def no_null_field(spec: FeatureSpec = VEHICLE) -> Column:
    cond = None
    for n in spec.fields:
        c = F.col(n).isNotNull()
        cond = c if cond is None else cond & c
    return cond


def is_complete(spec: FeatureSpec = VEHICLE) -> Column:
    """No field null and no number NaN (infinities pass)."""
    cond = no_null_field(spec)
    for n in spec.measures:
        cond = cond & ~F.isnan(F.col(n))
    return cond


def is_training_row(spec: FeatureSpec = VEHICLE) -> Column:
    """No field null and every number finite: a row the model can be trained on."""
    return F.coalesce(no_null_field(spec) & all_finite([F.col(n) for n in spec.measures]), F.lit(False))


def all_fields_null(spec: FeatureSpec = VEHICLE) -> Column:
    cond = None
    for n in spec.fields:
        c = F.col(n).isNull()
        cond = c if cond is None else cond & c
    return cond


# Decode outcomes, in the order they are tested.
OUTCOMES = ("blank", "unreadable", "incomplete", "non_finite", "training")


def decode_outcome(text: Column, spec: FeatureSpec = VEHICLE) -> Column:
    """Exactly one outcome per message: the first of OUTCOMES that applies."""
    return (F.when(is_blank(text), F.lit("blank"))
            .when(all_fields_null(spec), F.lit("unreadable"))
            .when(~F.coalesce(is_complete(spec), F.lit(False)), F.lit("incomplete"))
            .when(~is_training_row(spec), F.lit("non_finite"))
            .otherwise(F.lit("training")))


def training_rows(decoded: DataFrame, spec: FeatureSpec = VEHICLE) -> DataFrame:
    """Decoded records with no null field and finite numbers."""
    return decoded.filter(is_training_row(spec))


def to_examples(df: DataFrame, keep: Sequence[str], spec: FeatureSpec = VEHICLE) -> DataFrame:
    """`keep`, features (ten doubles in feature order, flags as 0/1) and label."""
    return df.select(*keep, feature_array(spec).alias("features"),
                     F.col(spec.label).cast("double").alias("label"))


def fuel_type_of_flags(spec: FeatureSpec = VEHICLE, invalid: str = "invalid") -> Column:
    """The category of the only true flag, or `invalid` when none or several are true."""
    n_true = None
    for n in spec.flags:
        c = F.col(n).cast("int")
        n_true = c if n_true is None else n_true + c
    letter = None
    for code, n in zip(spec.categories, spec.flags):
        letter = F.when(F.col(n), F.lit(code)) if letter is None else letter.when(F.col(n), F.lit(code))
    return F.when(n_true == 1, letter).otherwise(F.lit(invalid))


def normalized_fields(spec: FeatureSpec = VEHICLE) -> list[Column]:
    """Record fields as grouping keys, with -0.0 folded into 0.0 so equal values group together."""
    return ([(F.col(n) + F.lit(0.0)).alias(n) for n in spec.measures]
            + [F.col(n) for n in spec.flags])
