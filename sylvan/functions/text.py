"""String cleaning for names and codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any run of white space or Unicode separator (no-break space included).
_SPACE_RUN = r"[\s\p{Z}]+"


def collapse_spaces(col: Column) -> Column:
    """Trim and turn every run of white space into one ASCII space."""
    return F.trim(F.regexp_replace(col, _SPACE_RUN, " "))


def canonical_name(col: Column) -> Column:
    """Binomial name in one form: collapsed spaces, first letter upper, rest lower.

    Variants that differ only in case or white space map to the same name; an empty
    name becomes null.
    """
    s = collapse_spaces(col)
    name = F.concat(F.upper(F.substring(s, 1, 1)), F.lower(F.substring(s, 2, 1 << 30)))
    return F.when(F.length(s) > 0, name)


def clean_code(col: Column) -> Column:
    """Trimmed, upper-cased code; null when null or empty."""
    s = F.upper(F.regexp_replace(col, r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))
    return F.when(F.length(s) > 0, s)
