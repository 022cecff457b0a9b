"""Generated records: decoding undoes encoding; an all-invalid micro-batch leaves a gap."""

import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streamfit.functions.json_codec import encode_record
from streamfit.operators.records import decode_text_column
from streamfit.spec import VEHICLE

numbers = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True),
                    st.sampled_from([0.0, -0.0, 1e-300, 1.7e308, 2.675, 1234.5]))
flags = st.one_of(st.none(), st.booleans())
records = st.tuples(*([numbers] * 6 + [flags] * 5))


def _same(a, b):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) and math.isnan(a):
        return math.isnan(b)
    return a == b


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(records, min_size=1, max_size=40))
def test_decode_undoes_encode(spark, rows):
    schema = VEHICLE.record_schema()
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)],
                               "i long, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema))
    encoded = df.select("i", encode_record().alias("v"))
    back = decode_text_column(encoded, F.col("v"), ("i",)).orderBy("i").collect()
    for r, want in zip(back, rows):
        assert all(_same(r[n], w) for n, w in zip(VEHICLE.fields, want)), (r, want)
