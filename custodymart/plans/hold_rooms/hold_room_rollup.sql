WITH hold_rows AS (
    SELECT *,
           epoch(book_out_date_time - book_in_date_time) / 3600 AS hours_held,
           CASE WHEN book_out_date_time < TIMESTAMP '2025-06-24' THEN 12 ELSE 72 END AS limit_hours,
           year(book_in_date_time) - birth_year AS age
    FROM detention_stints
    WHERE detention_facility_code ILIKE '%HOLD'
), leveled AS (
    SELECT unnest(['room', 'state', 'national']) AS level, * FROM hold_rows
)
SELECT level,
       if(level = 'national', NULL, state) AS state,
       if(level = 'room', detention_facility_code, NULL) AS detention_facility_code,
       count(DISTINCT stint_id) AS times_used,
       count(DISTINCT unique_identifier) AS people,
       count(DISTINCT unique_identifier) FILTER (age < 18) AS children,
       count(DISTINCT stint_id) FILTER (hours_held >= limit_hours) AS breaches
FROM leveled
GROUP BY 1, 2, 3
