WITH banded AS (
    SELECT *, year(book_in_date_time) - birth_year AS age,
           CASE WHEN age IS NULL THEN 'unknown' WHEN age < 18 THEN 'child' WHEN age > 70 THEN 'elderly'
                ELSE 'adult' END AS age_band
    FROM detention_stints
    WHERE NOT likely_duplicate
)
SELECT grouping(citizenship_country, gender, age_band)::INTEGER AS grouping_level,
       citizenship_country, gender, age_band,
       count(DISTINCT unique_identifier) AS people,
       count(DISTINCT stint_id) AS stints,
       count(DISTINCT unique_identifier) FILTER (detention_facility_code ILIKE '%HOLD') AS hold_room_people
FROM banded
GROUP BY CUBE (citizenship_country, gender, age_band)
HAVING count(*) > 0
