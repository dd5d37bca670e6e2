WITH merged AS (
    SELECT detention_facility_code, stint_id,
           min(book_in_date_time) AS book_in, max(book_out_date_time) AS book_out
    FROM detention_stints
    WHERE NOT likely_duplicate AND stint_id IS NOT NULL AND detention_facility_code IS NOT NULL
    GROUP BY detention_facility_code, stint_id
), midnights AS (
    SELECT detention_facility_code, book_in, ended,
           unnest(generate_series(book_in::DATE::TIMESTAMP, ended, INTERVAL 1 DAY)) AS midnight
    FROM (SELECT *, least(book_out, TIMESTAMP '2026-01-01') AS ended FROM merged)
)
SELECT detention_facility_code, midnight::DATE AS census_date, count(*) AS n_present
FROM midnights
WHERE book_in <= midnight AND midnight < ended
GROUP BY ALL
