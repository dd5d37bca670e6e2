WITH per_release AS (
    SELECT DISTINCT ON (stint_id, published_at)
           stint_id, published_at,
           book_out_date_time, book_in_date_time, detention_facility_code, detention_release_reason
    FROM detention_stints
    WHERE NOT likely_duplicate AND stint_id IS NOT NULL
    ORDER BY ALL DESC NULLS LAST
), changes AS (
    SELECT *
    FROM per_release
    WINDOW by_release AS (PARTITION BY stint_id ORDER BY published_at)
    QUALIFY row_number() OVER by_release = 1
         OR book_out_date_time IS DISTINCT FROM lag(book_out_date_time) OVER by_release
         OR book_in_date_time IS DISTINCT FROM lag(book_in_date_time) OVER by_release
         OR detention_facility_code IS DISTINCT FROM lag(detention_facility_code) OVER by_release
         OR detention_release_reason IS DISTINCT FROM lag(detention_release_reason) OVER by_release
)
SELECT stint_id,
       row_number() OVER by_version::INTEGER AS version_no,
       book_in_date_time, book_out_date_time, detention_facility_code, detention_release_reason,
       published_at AS valid_from,
       lead(published_at) OVER by_version AS valid_to
FROM changes
WINDOW by_version AS (PARTITION BY stint_id ORDER BY published_at)
