"""Schema definitions and validation for all source tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

_INTEGER_TYPES = {"tinyint", "smallint", "int", "bigint"}


class SchemaError(ValueError):
    """Raised when a source is missing a required column or has a column of the wrong type."""


@dataclass(frozen=True)
class Schema:
    """Column names and their Spark types. A source must have the ``required`` columns; extra columns are allowed.

    ``multi_line`` indicates that the source's CSV files are expected to have line breaks inside quoted fields.
    """

    columns: dict[str, str]
    required: tuple[str, ...] = ()
    multi_line: bool = False

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def check(self, df: DataFrame, source: str) -> DataFrame:
        """Return ``df`` if it is valid, or raise a SchemaError listing all violations. Names are case-insensitive."""
        actual_types = {name.lower(): dtype for name, dtype in df.dtypes}
        errors = [
            f"{name} is missing" for name in self.required if name not in actual_types
        ]
        for name, expected_type in self.columns.items():
            actual_type = actual_types.get(name, expected_type)
            if (
                actual_type != expected_type
                and not {actual_type, expected_type} <= _INTEGER_TYPES
            ):
                errors.append(f"{name} is {actual_type}, not {expected_type}")
        if errors:
            raise SchemaError(f"{source}: {'; '.join(errors)}")
        return df


_STINT_CORE_COLUMNS = {
    "stint_id": "string",
    "stay_id": "string",
    "unique_identifier": "string",
    "book_in_date_time": "timestamp_ntz",
    "book_out_date_time": "timestamp_ntz",
    "detention_facility_code": "string",
    "state": "string",
    "bond_posted_date": "date",
    "bond_posted_amount": "double",
    "detention_release_reason": "string",
    "likely_duplicate": "boolean",
    "detention_facility": "string",
    "book_in_criminality": "string",
    "birth_year": "int",
    "final_order_yes_no": "string",
}

SCHEMAS = {
    "detention_stints": Schema(
        {
            **_STINT_CORE_COLUMNS,
            "gender": "string",
            "citizenship_country": "string",
            "most_serious_conviction_code": "string",
            "published_at": "timestamp_ntz",
        },
        required=tuple(_STINT_CORE_COLUMNS),
    ),
    "detention_stays": Schema(
        {
            "stay_id": "string",
            "unique_identifier": "string",
            "stay_book_in_date_time": "timestamp_ntz",
            "stay_book_out_date_time": "timestamp_ntz",
            "stay_release_reason": "string",
            "birth_year": "int",
            "initial_bond_amount": "double",
            "likely_duplicate": "boolean",
        }
    ),
    "arrests": Schema(
        {
            "arrest_id": "bigint",
            "unique_identifier": "string",
            "apprehension_date_time": "timestamp_ntz",
            "apprehension_state": "string",
            "apprehension_aor": "string",
            "apprehension_method": "string",
            "apprehension_criminality": "string",
            "birth_year": "int",
            "published_at": "timestamp_ntz",
        },
        required=("unique_identifier", "apprehension_date_time"),
    ),
    "detainers": Schema(
        {
            "detainer_id": "bigint",
            "unique_identifier": "string",
            "prepare_date": "date",
            "jail_name": "string",
            "jail_state": "string",
            "most_serious_conviction_code": "string",
            "lifted_text": "string",
            "lift_reason": "string",
        },
        required=("unique_identifier", "prepare_date"),
    ),
    "facility_population": Schema(
        {
            "detention_facility_code": "string",
            "population_date": "date",
            "n_detained": "bigint",
        },
        required=("detention_facility_code", "n_detained"),
    ),
    "facility_locations": Schema(
        {
            "detention_facility_code": "string",
            "latitude": "double",
            "longitude": "double",
        },
        required=("detention_facility_code", "latitude", "longitude"),
    ),
    "offense_codes": Schema(
        {"code": "string", "description": "string", "category": "string"}
    ),
    "holdroom_research": Schema(
        {
            "holdroom_detention_facility_code": "string",
            "holdroom_detention_facility": "string",
            "detention_facility_state": "string",
            "research_name": "string",
            "address": "string",
            "address_city": "string",
            "address_state": "string",
            "address_zip": "string",
            "reason": "string",
            "source_category": "string",
            "source": "string",
        },
        required=(
            "holdroom_detention_facility_code",
            "address",
            "address_city",
            "address_state",
            "address_zip",
        ),
        multi_line=True,
    ),
    "holdroom_office_xwalk": Schema(
        {"holdroom_detention_facility_code": "string", "office_id": "string"},
        required=("holdroom_detention_facility_code", "office_id"),
    ),
    "offices": Schema(
        {
            "office_name": "string",
            "agency": "string",
            "field_office_name": "string",
            "sub_office": "boolean",
            "address": "string",
            "city": "string",
            "state": "string",
            "zip": "string",
            "address_full": "string",
            "office_latitude": "double",
            "office_longitude": "double",
        },
        required=("office_name", "address", "city", "state", "zip"),
    ),
    "office_snapshots": Schema(
        {
            "office_name": "string",
            "address_full": "string",
            "office_latitude": "double",
            "office_longitude": "double",
            "geometry_office": "binary",
        }
    ),
    "listing_pages": Schema(
        {
            "page_id": "bigint",
            "url": "string",
            "listing": "string",
            "fetched_at": "timestamp_ntz",
            "html": "string",
        },
        required=("page_id", "url", "listing", "html"),
    ),
    "gazetteer": Schema(
        {"address_full": "string", "latitude": "double", "longitude": "double"},
        required=("address_full", "latitude", "longitude"),
    ),
    "responsibility_areas": Schema(
        {
            "area_of_responsibility_name": "string",
            "office_name": "string",
            "area_code": "string",
            "geometry": "binary",
        },
        required=("area_of_responsibility_name", "geometry"),
    ),
    "landed_files": Schema(
        {
            "file_id": "bigint",
            "dataset": "string",
            "file_name": "string",
            "file_format": "string",
            "landed_at": "timestamp_ntz",
            "content": "binary",
        },
        required=(
            "file_id",
            "dataset",
            "file_name",
            "file_format",
            "landed_at",
            "content",
        ),
    ),
}
