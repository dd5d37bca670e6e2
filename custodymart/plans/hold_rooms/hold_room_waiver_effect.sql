WITH merged AS (
    SELECT detention_facility_code, stint_id,
           min(book_in_date_time) AS book_in, max(book_out_date_time) AS book_out
    FROM detention_stints
    WHERE NOT likely_duplicate AND stint_id IS NOT NULL AND detention_facility_code ILIKE '%HOLD'
    GROUP BY detention_facility_code, stint_id
), completed AS (
    SELECT *, epoch(book_out - book_in) / 3600 AS hours_held, book_out < TIMESTAMP '2025-06-24' AS early
    FROM merged
    WHERE book_out >= book_in
)
SELECT detention_facility_code,
       count(*) FILTER (early) AS stints_before,
       count(*) FILTER (NOT early) AS stints_after,
       median(hours_held) FILTER (early) AS median_hours_before,
       median(hours_held) FILTER (NOT early) AS median_hours_after,
       avg((hours_held >= 12)::INTEGER) FILTER (early) AS share_12_hours_before,
       avg((hours_held >= 12)::INTEGER) FILTER (NOT early) AS share_12_hours_after
FROM completed
GROUP BY detention_facility_code
