"""Column expressions shared by every report: text to number, rounding, money text, periods."""

from bazaarlens.functions.numbers import (
    CLEAN_NUMBER_PATTERN,
    NUMBER,
    NUMBER_PREFIX_PATTERN,
    is_clean_number,
    money_text,
    num,
    plain_number_text,
    refund_money_text,
    round2,
    to_double,
)
from bazaarlens.functions.dates import Period, parse_day

__all__ = [
    "CLEAN_NUMBER_PATTERN",
    "NUMBER",
    "NUMBER_PREFIX_PATTERN",
    "Period",
    "is_clean_number",
    "money_text",
    "num",
    "parse_day",
    "plain_number_text",
    "refund_money_text",
    "round2",
    "to_double",
]
