"""Extract structured records from a table of stored web pages."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from custodymart.functions.text import strip
from custodymart.operators.relational import spread
from custodymart.session import prefer_small_batches
from custodymart.sources import markup

# Pickle the HTML parser by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(markup)

WHOLE_CARD_SELECTOR = ""


def extract_records_per_page(
    pages_df: DataFrame, card: str, fields: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per page, with the ``keep`` columns and a ``records`` array of one struct per ``card`` element.

    ``fields`` maps field names to class selectors. Each value is the untrimmed text of the card's first matching
    descendant, or null if none matches. Comments, scripts and null ``html`` values produce no records.
    """
    prefer_small_batches(pages_df.sparkSession)
    pages_df = pages_df.select(*keep, "html")
    record_type = StructType([StructField(name, StringType()) for name in fields])
    schema = StructType(
        [*pages_df.schema[:-1], StructField("records", ArrayType(record_type))]
    )
    return spread(pages_df).mapInArrow(
        partial(markup.extract_batches, card=card, fields=dict(fields)), schema
    )


def extract_records(
    pages_df: DataFrame, card: str, fields: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per ``card`` element across all pages, with the ``keep`` columns and each field's trimmed text."""
    records_df = extract_records_per_page(pages_df, card, fields, keep).select(
        *keep, F.inline("records")
    )
    return records_df.withColumns({name: strip(name) for name in fields})
