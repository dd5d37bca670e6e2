"""Column expressions for cleaning and formatting postal addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from custodymart.functions import ColumnOrName


def street_address(line1: ColumnOrName, line2: ColumnOrName) -> Column:
    """Concatenate both address lines and strip everything before the first digit to drop building names.

    The result is empty if there is no digit, and null only if both lines are null.
    """
    joined = F.concat_ws(" ", line1, line2)
    return F.when(
        F.coalesce(line1, line2).isNotNull(), F.regexp_replace(joined, r"\A[^0-9]+", "")
    )


def zip5(postal_code: ColumnOrName) -> Column:
    """Extract the leading five digits of a postal code, or null if it does not start with five digits."""
    return F.regexp_substr(postal_code, F.lit(r"\A[0-9]{5}"))


def pad_zip_code(postal_code: ColumnOrName) -> Column:
    """Trim a ZIP code and restore leading zeros dropped by a spreadsheet. Other text is only trimmed."""
    trimmed = F.trim(postal_code)
    return F.when(trimmed.rlike(r"\A[0-9]{1,4}\z"), F.lpad(trimmed, 5, "0")).otherwise(
        trimmed
    )


def full_address(
    street: ColumnOrName,
    city: ColumnOrName,
    state: ColumnOrName,
    postal_code: ColumnOrName,
) -> Column:
    """Format an address as ``street, city, state postal_code``; null if any component is null."""
    return F.concat(
        street, F.lit(", "), city, F.lit(", "), state, F.lit(" "), postal_code
    )


def normalize_address(address: ColumnOrName) -> Column:
    """Lowercase and trim an address and collapse repeated spaces, so matching ignores case and spacing."""
    return F.lower(F.trim(F.regexp_replace(address, " {2,}", " ")))
