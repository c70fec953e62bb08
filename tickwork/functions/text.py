"""Column expressions for the text conventions of hand-maintained schedule tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed from both ends: space, tab, line feed, vertical tab, form feed, carriage return.
_WHITE_SPACE = " \t\n\x0b\f\r"
# A date typed as month/day/four-digit year, with one- or two-digit month and day.
_MDY = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"


def strip_ws(c: Column) -> Column:
    """Remove white space at both ends (a plain character trim, far cheaper than a regex)."""
    return F.btrim(c, F.lit(_WHITE_SPACE))


def norm(c: Column) -> Column:
    """Trimmed and lower-cased, the form keywords and names are compared in."""
    return F.lower(strip_ws(c))


def flag_converts(c: Column) -> Column:
    """True when a text flag is NULL or reads 'true' / 'false' after trimming, in any case."""
    return c.isNull() | norm(c).isin("true", "false")


def parse_flag(c: Column) -> Column:
    """Text flag to boolean; NULL stays NULL and unconvertible text becomes NULL."""
    n = norm(c)
    return F.when(n == "true", F.lit(True)).when(n == "false", F.lit(False))


def parse_mdy(c: Column) -> Column:
    """M/d/yyyy text (trimmed) to a date; NULL for other formats or impossible dates."""
    t = strip_ws(c)
    month = F.regexp_extract(t, _MDY, 1)
    day = F.regexp_extract(t, _MDY, 2)
    year = F.regexp_extract(t, _MDY, 3)
    iso = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.when(t.rlike(_MDY), iso.try_cast("date"))


def first_line(c: Column) -> Column:
    """Text before the first line break."""
    return F.regexp_extract(c, r"^([^\r\n]*)", 1)
