"""Scalar column functions: text parsing, hour keys and missing-value tests."""

from tripmart.functions.keys import hour_key, hour_key_of_parts, key_date
from tripmart.functions.missing import is_missing, is_valid_number, missing_counts, valid_or_null
from tripmart.functions.parsing import parse_date, parse_date_time

__all__ = [
    "hour_key",
    "hour_key_of_parts",
    "is_missing",
    "is_valid_number",
    "key_date",
    "missing_counts",
    "parse_date",
    "parse_date_time",
    "valid_or_null",
]
