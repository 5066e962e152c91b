"""Splitting of CSV text lines into cells, in the JVM.

A cell starting with a double quote runs to its closing quote, a doubled quote inside
standing for one; other cells run to the next comma. Cells are trimmed after unquoting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.parsing import trim_ws

# One cell: a quoted run (possessive, so long cells neither backtrack nor recurse deeply),
# an unquoted run not starting with a quote, or nothing.
_QUOTED = r'"(?:[^"]++|"")*+"[^,]*+'
_CELL = rf'{_QUOTED}|[^,"][^,]*+|'
_LINE = rf"^(?:,(?:{_CELL}))*+$"


def strip_cr(line: Column) -> Column:
    """Drop one trailing carriage return (CRLF files)."""
    return F.regexp_replace(line, "\r$", "")


def well_formed(line: Column) -> Column:
    """False when a quoted cell is not closed."""
    return F.concat(F.lit(","), line).rlike(_LINE)


def _unquote(cell: Column) -> Column:
    body = F.regexp_extract(cell, r'^"((?:[^"]++|"")*+)"', 1)
    rest = F.regexp_extract(cell, r'^"(?:[^"]++|"")*+"(.*)$', 1)
    return F.when(cell.startswith('"'), F.concat(F.regexp_replace(body, '""', '"'), rest)).otherwise(cell)


def cell_count(line: Column) -> Column:
    """Number of cells of one CSV line, without taking them apart."""
    return F.regexp_count(F.concat(F.lit(","), line), F.lit(f",({_CELL})"))


def csv_cells(line: Column) -> Column:
    """The trimmed, unquoted cells of one CSV line as an array of strings."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(rf",({_CELL})"), 1)
    return F.transform(raw, lambda c: trim_ws(_unquote(c)))
