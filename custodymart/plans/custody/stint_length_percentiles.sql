WITH merged AS (
    SELECT detention_facility_code, stint_id,
           min(book_in_date_time) AS book_in, max(book_out_date_time) AS book_out
    FROM detention_stints
    WHERE NOT likely_duplicate AND stint_id IS NOT NULL AND detention_facility_code IS NOT NULL
    GROUP BY detention_facility_code, stint_id
)
SELECT detention_facility_code,
       year(book_in)::INTEGER AS book_in_year,
       count(*) AS stints,
       quantile_cont(days_held, 0.5) AS p50_days,
       quantile_cont(days_held, 0.9) AS p90_days,
       quantile_cont(days_held, 0.99) AS p99_days,
       max(days_held) AS max_days
FROM (SELECT *, epoch(book_out - book_in) / 86400 AS days_held FROM merged)
WHERE days_held >= 0
GROUP BY ALL
