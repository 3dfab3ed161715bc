"""Byte and text helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(col: Column | str) -> Column:
    """Key or value bytes read as UTF-8 text; null stays null."""
    col = F.col(col) if isinstance(col, str) else col
    return col.cast("string")


def decimal_int(col: Column | str) -> Column:
    """Text holding an optionally negative decimal integer as INT, else null."""
    col = F.col(col) if isinstance(col, str) else col
    return F.when(col.rlike(r"^-?[0-9]+$"), col.try_cast("int"))
