"""Column expressions: text, clock, parsing and formatting helpers."""

from geoscope.functions.clock import (
    calendar_date,
    day_number,
    hour_of_day,
    iso_weekday,
    local_hour,
    local_millis,
)
from geoscope.functions.format import field_text, has_line_break_or_tab, tab_line
from geoscope.functions.text import (
    code_point_length,
    distinct_tokens,
    lowercase,
    token_count,
    tokenize,
    utf16_length,
    utf16_length_at_least,
)

__all__ = [
    "calendar_date",
    "code_point_length",
    "day_number",
    "distinct_tokens",
    "field_text",
    "has_line_break_or_tab",
    "hour_of_day",
    "iso_weekday",
    "local_hour",
    "local_millis",
    "lowercase",
    "tab_line",
    "token_count",
    "tokenize",
    "utf16_length",
    "utf16_length_at_least",
]
