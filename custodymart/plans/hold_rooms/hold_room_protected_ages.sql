WITH hold_rows AS (
    SELECT *,
           epoch(book_out_date_time - book_in_date_time) / 3600 AS hours_held,
           CASE WHEN book_out_date_time < TIMESTAMP '2025-06-24' THEN 12 ELSE 72 END AS limit_hours,
           year(book_in_date_time) - birth_year AS age
    FROM detention_stints
    WHERE detention_facility_code ILIKE '%HOLD'
)
SELECT detention_facility_code,
       year(book_in_date_time)::INTEGER AS book_in_year,
       if(age < 18, 'child', 'elderly') AS age_group,
       count(DISTINCT unique_identifier) AS people,
       count(DISTINCT stint_id) AS stints,
       count(DISTINCT stint_id) FILTER (hours_held >= limit_hours) AS breaches,
       max(hours_held) AS max_hours
FROM hold_rows
WHERE age < 18 OR age > 70
GROUP BY ALL
