"""JSON record codec: one fixed-schema parse per value, and a lossless encoder.

Decoding rule: a value is one JSON object, optionally surrounded by white
space. Keys match field names exactly; extra keys are ignored. Numbers take
JSON numbers and the bare tokens NaN, Infinity and -Infinity, plus the quoted
string "NaN"; any other quoted value is null. Flags take only true or false.
Anything that is not one object (blank, an array, truncated text, a leading
byte-order mark) decodes to a record of nulls.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamfit.spec import VEHICLE, FeatureSpec

# JSON white space: space, tab, carriage return, line feed.
JSON_WHITESPACE = " \t\r\n"


def strip_json_whitespace(text: Column) -> Column:
    """Remove leading and trailing JSON white space."""
    return F.trim(text, F.lit(JSON_WHITESPACE))


def is_blank(text: Column) -> Column:
    """True for a null value or one holding only white space (or nothing)."""
    return text.isNull() | (F.length(strip_json_whitespace(text)) == 0)


def looks_like_object(text: Column) -> Column:
    """True when the stripped text starts with '{' and ends with '}'."""
    stripped = strip_json_whitespace(text)
    return stripped.startswith("{") & stripped.endswith("}")


def binary_to_text(value: Column) -> Column:
    """Decode UTF-8 bytes to text, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def decode_record(text: Column, spec: FeatureSpec = VEHICLE) -> Column:
    """Parse `text` once against the record schema; returns a struct column.

    Non-objects give a null struct, which flattens to a record of nulls.
    Jackson accepts the quoted strings "Infinity", "+NaN" and the like for
    doubles; those fields are set to null so that only the quoted "NaN" counts.
    """
    return parse_object(text, spec.record_schema())


def parse_object(text: Column, schema: T.DataType) -> Column:
    """`text` parsed once as `schema` if it is exactly one JSON object, else null.

    The text is read as the first element of an array that ends with a null, so
    anything after the object breaks the array or changes its length. Only a text with a closing
    bracket could end that array itself; such a text must also fill an array of length one.
    """
    # The length needs plain JSON, so bare tokens such as NaN are read as numbers.
    plain = F.regexp_replace(text, "[+-]?(NaN|INF|Infinity)", "0")
    alone = ~text.contains("]") | (F.json_array_length(F.concat(F.lit("["), plain, F.lit("]"))) == 1)
    elements = F.from_json(F.concat(F.lit("["), text, F.lit(",null]")), T.ArrayType(schema), {"allowSingleQuotes": "false"})
    only = F.transform(F.array(elements), lambda e: F.when(F.size(e) == 2, F.get(e, F.lit(0))))
    return F.when(looks_like_object(text) & alone, F.get(only, F.lit(0)))


def _quoted_special(text: Column, name: str) -> Column:
    # The field's value is a quoted string other than "NaN", or a bare token such as +INF that isn't JSON's.
    return text.rlike('"' + name + r'"\s*:\s*("(?!NaN")|\+|-?INF)')


def record_fields(struct: Column, text: Column, spec: FeatureSpec = VEHICLE) -> list[Column]:
    """The fields of a decoded struct as columns, quoted non-finite numbers nulled."""
    out = []
    for name in spec.measures:
        v = struct.getField(name)
        non_finite = F.isnan(v) | (F.abs(v) == F.lit(float("inf")))
        out.append(F.when(non_finite & _quoted_special(text, name), F.lit(None).cast("double"))
                   .otherwise(v).alias(name))
    for name in spec.flags:
        out.append(struct.getField(name).alias(name))
    return out


def _json_number(c: Column) -> Column:
    # Spark prints doubles as JSON numbers (2.4, 1.0E-5) and non-finite values as
    # the bare tokens NaN, Infinity and -Infinity, which the decoder reads back.
    return F.coalesce(c.cast("double").cast("string"), F.lit("null"))


def _json_bool(c: Column) -> Column:
    return F.coalesce(c.cast("boolean").cast("string"), F.lit("null"))


def encode_record(spec: FeatureSpec = VEHICLE, prefix: str = "") -> Column:
    """One compact JSON object with every record field, nulls written as null.

    Decoding the result with `decode_record` gives back exactly the same fields.
    """
    parts: list[Column] = []
    for i, name in enumerate(spec.fields):
        parts.append(F.lit(("{" if i == 0 else ",") + '"' + name + '":'))
        col = F.col(prefix + name)
        parts.append(_json_bool(col) if name in spec.flags else _json_number(col))
    parts.append(F.lit("}"))
    return F.concat(*parts)
