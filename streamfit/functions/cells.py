"""Typing rules for CSV text cells.

A cell is stripped of leading and trailing spaces and tabs only. A numeric
cell must then be a plain decimal literal (optional sign, digits with an
optional point and fraction, optional exponent); a flag cell must be true or
false in any letter case. Anything else, header text and other white space
included, becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal literal such as 2.4, -3, 230.0 or 2.400e+00.
DECIMAL_LITERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# The characters stripped around a cell: space and tab.
CELL_PADDING = " \t"


def strip_cell(cell: Column) -> Column:
    return F.trim(cell, F.lit(CELL_PADDING))


def number_cell(cell: Column) -> Column:
    """A double, or null when the stripped cell is not a plain decimal literal."""
    s = strip_cell(cell)
    return F.when(s.rlike(DECIMAL_LITERAL), s.try_cast("double"))


def flag_cell(cell: Column) -> Column:
    """A boolean, or null unless the stripped cell is true or false in any case."""
    s = F.lower(strip_cell(cell))
    return F.when(s == "true", F.lit(True)).when(s == "false", F.lit(False))
