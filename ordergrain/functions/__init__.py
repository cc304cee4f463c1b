"""Column functions: text cleaners and value parsers."""

from ordergrain.functions.text import (
    clean_person_name,
    fill_missing,
    format_phone,
    is_full_phone,
    normalize_column_names,
    normalize_header,
    normalize_name,
    unquote_if_wrapped,
    unquote_text,
)
from ordergrain.functions.values import (
    bad_text,
    load_day,
    month_start,
    parse_amount,
    parse_date,
    profit_total,
    round_total,
)

__all__ = [
    "bad_text", "clean_person_name", "fill_missing", "format_phone", "is_full_phone",
    "load_day", "month_start", "normalize_column_names", "normalize_header", "normalize_name",
    "parse_amount", "parse_date", "profit_total", "round_total", "unquote_if_wrapped",
    "unquote_text",
]
