"""Constants for commonly used source column names."""

# Stints: one person's time in one facility. A stay is a sequence of stints.
STINT_ID = "stint_id"
STAY_ID = "stay_id"
PERSON_ID = "unique_identifier"
BOOK_IN = "book_in_date_time"
BOOK_OUT = "book_out_date_time"
FACILITY_CODE = "detention_facility_code"
FACILITY_NAME = "detention_facility"
STATE = "state"
RELEASE_REASON = "detention_release_reason"
BOND_AMOUNT = "bond_posted_amount"
CRIMINALITY = "book_in_criminality"
FINAL_ORDER = "final_order_yes_no"
BIRTH_YEAR = "birth_year"
CONVICTION_CODE = "most_serious_conviction_code"
DUPLICATE_FLAG = "likely_duplicate"
PUBLISHED_AT = "published_at"

# Arrests.
ARREST_ID = "arrest_id"
ARRESTED_AT = "apprehension_date_time"

# Daily population reports.
REPORT_DATE = "population_date"
HEAD_COUNT = "n_detained"

# Offices and the lookup tables that map hold rooms to them.
ROOM_CODE = "holdroom_detention_facility_code"
OFFICE_ID = "office_id"
ADDRESS = "address_full"
LATITUDE = "office_latitude"
LONGITUDE = "office_longitude"
