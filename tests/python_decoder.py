"""A plain-Python decoder applying the record rules, to check the Spark jobs against."""

import json
import math

from streamfit.spec import VEHICLE

FIELDS = VEHICLE.fields
MEASURES = VEHICLE.measures
FLAGS = VEHICLE.flags


def decode_text(text):
    nulls = {f: None for f in FIELDS}
    if text is None:
        return nulls
    s = text.strip(" \t\r\n")
    if not (s.startswith("{") and s.endswith("}")):
        return nulls
    try:
        obj = json.loads(text)
    except ValueError:
        return nulls
    if not isinstance(obj, dict):
        return nulls
    out = {}
    for f in MEASURES:
        v = obj.get(f)
        if isinstance(v, bool):
            out[f] = None
        elif isinstance(v, (int, float)):
            out[f] = float(v)
        elif v == "NaN":
            out[f] = math.nan
        else:
            out[f] = None
    for f in FLAGS:
        v = obj.get(f)
        out[f] = v if isinstance(v, bool) else None
    return out


def decode_bytes(value):
    return decode_text(None if value is None else bytes(value).decode("utf-8", errors="replace"))


def is_training(rec):
    return all(rec[f] is not None for f in FIELDS) and all(math.isfinite(rec[f]) for f in MEASURES)


def outcome(value):
    text = None if value is None else bytes(value).decode("utf-8", errors="replace")
    rec = decode_text(text)
    if text is None or text.strip(" \t\r\n") == "":
        return "blank"
    if all(rec[f] is None for f in FIELDS):
        return "unreadable"
    if any(rec[f] is None for f in FIELDS) or any(math.isnan(rec[f]) for f in MEASURES):
        return "incomplete"
    if not is_training(rec):
        return "non_finite"
    return "training"


def same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return a == b
