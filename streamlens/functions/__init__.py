"""Column expressions used by the jobs. All run inside the JVM."""

from streamlens.functions.names import full_name
from streamlens.functions.time import (
    age_years,
    epoch_ms,
    epoch_ms_ntz,
    floor_div,
    format_instant_utc,
    local_date,
    second_of_minute,
    window_start_ms,
    ymd,
)
from streamlens.functions.birthdate import parse_birth_date
from streamlens.functions.text import decimal_int, utf8_text

__all__ = [
    "age_years",
    "decimal_int",
    "epoch_ms",
    "epoch_ms_ntz",
    "floor_div",
    "format_instant_utc",
    "full_name",
    "local_date",
    "parse_birth_date",
    "second_of_minute",
    "utf8_text",
    "window_start_ms",
    "ymd",
]
