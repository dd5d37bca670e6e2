WITH hold_rows AS (
    SELECT *,
           epoch(book_out_date_time - book_in_date_time) / 3600 AS hours_held,
           CASE WHEN book_out_date_time < TIMESTAMP '2025-06-24' THEN 12 ELSE 72 END AS limit_hours,
           year(book_in_date_time) - birth_year AS age
    FROM detention_stints
    WHERE detention_facility_code ILIKE '%HOLD'
), dated AS (
    SELECT *, date_trunc('month', book_in_date_time)::DATE AS book_in_month
    FROM hold_rows
    WHERE book_in_date_time IS NOT NULL
)
SELECT detention_facility_code, book_in_month,
       count(DISTINCT stint_id) AS times_used,
       count(DISTINCT unique_identifier) AS people,
       count(DISTINCT stint_id) FILTER (hours_held >= limit_hours) AS breaches,
       book_in_month IN (SELECT book_in_month FROM dated WHERE published_at >= TIMESTAMP '2026-01-01') AS refreshed
FROM dated
GROUP BY detention_facility_code, book_in_month
