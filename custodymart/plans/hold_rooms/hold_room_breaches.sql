WITH hold_rows AS (
    SELECT *,
           epoch(book_out_date_time - book_in_date_time) / 3600 AS hours_held,
           CASE WHEN book_out_date_time < TIMESTAMP '2025-06-24' THEN 12 ELSE 72 END AS limit_hours,
           year(book_in_date_time) - birth_year AS age
    FROM detention_stints
    WHERE detention_facility_code ILIKE '%HOLD'
)
SELECT DISTINCT ON (detention_facility_code, stint_id)
       detention_facility_code, stint_id, book_in_date_time, book_out_date_time,
       limit_hours, hours_held, hours_held - limit_hours AS excess_hours
FROM hold_rows
WHERE stint_id IS NOT NULL AND hours_held >= limit_hours
ORDER BY hours_held DESC, book_in_date_time
