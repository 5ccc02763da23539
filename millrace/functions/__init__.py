"""Scalar column expressions shared by the operators."""

from millrace.functions.crypto import decrypt_field, encrypt_field, md5_hex
from millrace.functions.numbers import (
    MISSING_READING,
    parse_amount,
    parse_date,
    parse_exact_amount,
    parse_int32,
    parse_int64,
    parse_non_negative_int64,
    parse_reading,
    utc_date_of_millis,
    utc_month_of_millis,
    utc_timestamp_of_millis,
    utc_year_of_millis,
)
from millrace.functions.text import (
    TOKEN_PATTERN,
    after_first,
    before_first,
    case_fold,
    control_trim,
    field,
    split_fields,
    strip_cr,
    token_count,
    tokens,
)

__all__ = [
    "MISSING_READING",
    "TOKEN_PATTERN",
    "after_first",
    "before_first",
    "case_fold",
    "control_trim",
    "decrypt_field",
    "encrypt_field",
    "field",
    "md5_hex",
    "parse_amount",
    "parse_date",
    "parse_exact_amount",
    "parse_int32",
    "parse_int64",
    "parse_non_negative_int64",
    "parse_reading",
    "split_fields",
    "strip_cr",
    "token_count",
    "tokens",
    "utc_date_of_millis",
    "utc_month_of_millis",
    "utc_timestamp_of_millis",
    "utc_year_of_millis",
]
