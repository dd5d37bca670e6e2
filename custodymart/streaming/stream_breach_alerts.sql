WITH hold_rows AS (
    SELECT *,
           epoch(book_out_date_time - book_in_date_time) / 3600 AS hours_held,
           CASE WHEN book_out_date_time < TIMESTAMP '2025-06-24' THEN 12 ELSE 72 END AS limit_hours,
           year(book_in_date_time) - birth_year AS age
    FROM detention_stints
    WHERE detention_facility_code ILIKE '%HOLD'
)
SELECT DISTINCT
       stint_id, detention_facility_code, book_in_date_time, book_out_date_time, limit_hours, hours_held,
       (
           SELECT max(office_id) FROM holdroom_office_xwalk
           WHERE holdroom_detention_facility_code = h.detention_facility_code
       ) AS office_id,
       (
           SELECT max(address_city) FROM holdroom_research
           WHERE holdroom_detention_facility_code = h.detention_facility_code
       ) AS research_city
FROM hold_rows h
WHERE stint_id IS NOT NULL AND hours_held >= limit_hours
