WITH bookings AS (
    SELECT *, lag(code) OVER (PARTITION BY stay_id ORDER BY book_in, code) AS previous_code
    FROM (
        SELECT DISTINCT stay_id, book_in_date_time AS book_in, detention_facility_code AS code
        FROM detention_stints
        WHERE NOT likely_duplicate AND stay_id IS NOT NULL AND book_in IS NOT NULL AND code IS NOT NULL
    )
), routes AS (
    SELECT code AS first_code, lead(code) OVER in_stay AS second_code, lead(code, 2) OVER in_stay AS third_code
    FROM bookings
    WHERE previous_code IS DISTINCT FROM code
    WINDOW in_stay AS (PARTITION BY stay_id ORDER BY book_in, code)
    QUALIFY third_code IS NOT NULL
)
SELECT first_code, second_code, third_code, count(*) AS approx_occurrences
FROM routes
GROUP BY first_code, second_code, third_code
HAVING count(*) * 1000 >= (SELECT count(*) FROM routes)
