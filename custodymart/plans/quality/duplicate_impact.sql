WITH bookings AS (
    SELECT detention_facility_code AS code, count(*) FILTER (NOT likely_duplicate) AS kept
    FROM detention_stints
    WHERE unique_identifier IS NOT NULL AND book_in_date_time IS NOT NULL
    GROUP BY detention_facility_code, unique_identifier, book_in_date_time
), misses AS (
    SELECT code, sum(kept - 1) FILTER (kept > 0) AS repeats, count(*) FILTER (kept = 0) AS lost
    FROM bookings
    GROUP BY code
)
SELECT detention_facility_code,
       count(*) AS raw_rows,
       count(*) FILTER (likely_duplicate) AS flagged_rows,
       count(*) FILTER (likely_duplicate IS NULL) AS unknown_rows,
       count(*) FILTER (NOT likely_duplicate) AS kept_rows,
       coalesce(any_value(repeats), 0)::BIGINT AS missed_repeats,
       coalesce(any_value(lost), 0) AS lost_bookings,
       avg(epoch(book_out_date_time - book_in_date_time)) / 86400 AS raw_average_days,
       avg(epoch(book_out_date_time - book_in_date_time)) FILTER (NOT likely_duplicate) / 86400 AS kept_average_days
FROM detention_stints
LEFT JOIN misses ON code IS NOT DISTINCT FROM detention_facility_code
GROUP BY detention_facility_code
