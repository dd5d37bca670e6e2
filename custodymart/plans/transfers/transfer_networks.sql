WITH RECURSIVE bookings AS (
    SELECT *, lag(code) OVER (PARTITION BY stay_id ORDER BY book_in, code) AS previous_code
    FROM (
        SELECT DISTINCT stay_id, book_in_date_time AS book_in, detention_facility_code AS code
        FROM detention_stints
        WHERE NOT likely_duplicate AND stay_id IS NOT NULL AND book_in IS NOT NULL AND code IS NOT NULL
    )
), main AS (
    SELECT DISTINCT ON (sender) previous_code AS sender, code AS main_destination
    FROM bookings
    WHERE previous_code <> code
    GROUP BY previous_code, code
    ORDER BY count(*) DESC, code
), links AS (
    SELECT sender AS here, main_destination AS there FROM main
    UNION
    SELECT main_destination, sender FROM main
), reached(origin, here) AS (
    SELECT code, code FROM bookings
    UNION
    SELECT origin, there FROM reached JOIN links USING (here)
)
SELECT origin AS detention_facility_code, main_destination, min(here) AS network_id, count(*) AS network_size
FROM reached
LEFT JOIN main ON sender = origin
GROUP BY origin, main_destination
