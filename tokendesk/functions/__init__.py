"""Column-level helpers built from Spark built-in functions only (no Python UDFs)."""

from tokendesk.functions.parsing import (
    is_blank,
    parse_decimal,
    parse_timestamp,
    strip_ws,
    elapsed_micros,
    epoch_micros,
    hour_start,
    zoneless,
)
from tokendesk.functions.formatting import money_text, percent_text

__all__ = [
    "elapsed_micros",
    "epoch_micros",
    "hour_start",
    "is_blank",
    "money_text",
    "parse_decimal",
    "parse_timestamp",
    "percent_text",
    "strip_ws",
    "zoneless",
]
