"""Validation and decoding of the comma-separated schedule lists of a rule.

Every function takes an already trimmed, lower-cased token so that it can be
used both on exploded token rows and inside higher-order functions over the
split list, which keeps rule validation a narrow, shuffle-free projection.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELDS = ("days_of_month", "days_of_week", "hour", "minute")

# Inclusive bounds of a plain integer token per field.
INT_BOUNDS = {"days_of_month": (1, 31), "days_of_week": (1, 7), "hour": (0, 23), "minute": (0, 59)}
# Largest N allowed in 'last-N' / 'last+N'.
MAX_MONTH_END_OFFSET = 30

_INT = r"^[0-9]+$"
_MONTH_END = r"^last([+-])([0-9]+)$"


def token_reason(field: str, token: Column, n_tokens: Column) -> Column:
    """Why a token is invalid for its field ('missing', 'range', 'all_in_list',
    'malformed'), or NULL when it is valid."""
    lo, hi = INT_BOUNDS[field]
    as_int = token.try_cast("int")
    int_reason = F.when(as_int.between(lo, hi), F.lit(None).cast("string")).otherwise(F.lit("range"))
    missing = token.isNull() | (token == "")
    r = F.when(missing, F.lit("missing"))
    if field in ("days_of_month", "days_of_week"):
        r = r.when(token == "all", F.when(n_tokens == 1, F.lit(None).cast("string")).otherwise(F.lit("all_in_list")))
    r = r.when(token.rlike(_INT), int_reason)
    if field == "days_of_month":
        offset = F.regexp_extract(token, _MONTH_END, 2).try_cast("int")
        r = r.when(token == "last", F.lit(None).cast("string")).when(
            token.rlike(_MONTH_END),
            F.when(offset.between(0, MAX_MONTH_END_OFFSET), F.lit(None).cast("string")).otherwise(F.lit("range")),
        )
    return r.otherwise(F.lit("malformed"))


def is_month_end(token: Column) -> Column:
    return (token == "last") | token.rlike(_MONTH_END)


def month_end_offset(token: Column) -> Column:
    """Signed day offset from the month's last day: 0 for 'last', -N / +N otherwise."""
    sign = F.when(F.regexp_extract(token, _MONTH_END, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    n = F.regexp_extract(token, _MONTH_END, 2)
    return F.when(token == "last", F.lit(0)).otherwise(sign * n.try_cast("int"))
