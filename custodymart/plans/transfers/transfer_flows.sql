WITH bookings AS (
    SELECT *, lag(code) OVER (PARTITION BY stay_id ORDER BY book_in, code) AS previous_code
    FROM (
        SELECT DISTINCT stay_id, book_in_date_time AS book_in, detention_facility_code AS code
        FROM detention_stints
        WHERE NOT likely_duplicate AND stay_id IS NOT NULL AND book_in IS NOT NULL AND code IS NOT NULL
    )
)
SELECT previous_code AS from_code, code AS to_code,
       count(*) AS transfers,
       count(DISTINCT stay_id) AS stays,
       transfers / sum(transfers) OVER (PARTITION BY previous_code) AS share_of_outflow,
       min(book_in) AS first_transfer,
       max(book_in) AS last_transfer
FROM bookings
WHERE previous_code <> code
GROUP BY previous_code, code
