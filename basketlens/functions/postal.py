"""Postal code cleaning, validation and repair.

The order export carries codes as typed by customers and as mangled by a
spreadsheet round trip: ``9437.0`` (read as a float), ``1001`` (a Slovak code that
lost its leading zero), ``811 01`` or ``110-00`` (separators), padding and junk.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid code is 3 to 5 ASCII digits and nothing else (\z: the very end, so a
# trailing line break cannot slip through as it could with $).
VALID_CODE = r"^[0-9]{3,5}\z"


def clean_code(raw: Column) -> Column:
    """null -> '', drop one trailing '.0', strip edge white space, remove spaces and hyphens."""
    text = F.coalesce(raw, F.lit(""))
    text = F.regexp_replace(text, r"\.0\z", "")
    text = F.regexp_replace(text, r"^\s+|\s+\z", "")
    return F.regexp_replace(text, "[ -]", "")


def is_valid_code(clean: Column) -> Column:
    return clean.rlike(VALID_CODE)


def repaired_code(clean: Column, valid: Column, country: Column) -> Column:
    """The lookup form: Slovak 4-digit codes regain their leading zero; invalid codes give null."""
    sk_short = (country == F.lit("SK")) & (F.length(clean) == 4)
    fixed = F.when(sk_short, F.concat(F.lit("0"), clean)).otherwise(clean)
    return F.when(valid, fixed)
