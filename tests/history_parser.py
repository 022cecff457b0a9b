"""History training rows parsed in plain Python by the cell rules, in export order."""

import re

from tests.python_decoder import FIELDS

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def parse_cell(name, cell):
    if cell is None:
        return None
    s = cell.strip(" \t")
    if name.startswith("Fuel_Type_"):
        low = s.lower()
        return True if low == "true" else False if low == "false" else None
    return float(s) if NUMBER.fullmatch(s) else None


def history_rows(spark, root):
    rows = spark.read.parquet(f"{root}/vehicle_history.parquet").orderBy("file_name", "line_no").collect()
    out = []
    for r in rows:
        rec = {f: parse_cell(f, r[f]) for f in FIELDS}
        if all(rec[f] is not None for f in FIELDS):
            out.append(rec)
    return out
