"""Column expressions for cleaning and matching free text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from custodymart.functions import ColumnOrName, as_column

# Characters with the Unicode White_Space property, including the no-break space.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def matches_ilike(text: ColumnOrName, pattern: str) -> Column:
    """Match a SQL ``LIKE`` pattern case-insensitively, without trimming."""
    return as_column(text).ilike(pattern)


def strip(text: ColumnOrName) -> Column:
    """Trim Unicode whitespace. ``F.trim`` removes only the ASCII space."""
    return F.btrim(text, F.lit(WHITESPACE))


def squish(text: ColumnOrName) -> Column:
    """Collapse each run of Unicode whitespace to a single space, then trim."""
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def null_if_empty(text: ColumnOrName) -> Column:
    """Convert empty strings to null."""
    return F.nullif(as_column(text), F.lit(""))


def is_blank(text: ColumnOrName) -> Column:
    """Return true if the text is null, empty or only spaces."""
    return null_if_empty(F.trim(text)).isNull()


def replace_first(text: ColumnOrName, old: str, new: str) -> Column:
    """Replace only the first occurrence of the literal ``old``."""
    replacement = re.sub(r"[\\$\d]", r"\\\g<0>", new)
    return F.regexp_replace(text, rf"(?s)\A(.*?){re.escape(old)}", f"$1{replacement}")


def extract_labelled_section(
    text: ColumnOrName, start_label: str, stop_label: str
) -> Column:
    """Extract the text between the first ``start_label`` and the next ``stop_label`` or the end of the string.

    Labels match case-insensitively and whitespace is normalized. Return null if ``start_label`` is not found.
    """
    pattern = rf"(?isu){re.escape(start_label)}(.*?)(?:{re.escape(stop_label)}|\z)"
    return squish(F.get(F.regexp_extract_all(text, F.lit(pattern), 1), 0))


def agency_suffix(text: ColumnOrName) -> Column:
    """Return the text after the last hyphen, minus leading whitespace, or the whole text if it has no hyphen."""
    return F.regexp_replace(text, r"(?sU)\A.*-\s*", "")


def extract_ascii_words(text: ColumnOrName) -> Column:
    """Tokenize text into lowercase runs of ASCII letters and digits."""
    return F.transform(
        F.regexp_extract_all(text, F.lit("[A-Za-z0-9]+"), 0), lambda word: F.lower(word)
    )


def offense_code(text: ColumnOrName) -> Column:
    """Zero-pad an offense code to four digits; null unless the trimmed text is one to four digits."""
    digits = F.trim(text)
    return F.when(digits.rlike(r"\A[0-9]{1,4}\z"), F.lpad(digits, 4, "0"))


def page_count(pager_text: ColumnOrName) -> Column:
    """Return the largest number in the pagination text that fits in an int, with a minimum of 1."""
    numbers = F.regexp_extract_all(pager_text, F.lit("[0-9]+"), 0)
    return F.greatest(
        F.array_max(F.transform(numbers, lambda number: number.try_cast("int"))),
        F.lit(1),
    )
