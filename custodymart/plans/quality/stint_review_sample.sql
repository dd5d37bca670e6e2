WITH candidates AS (
    SELECT DISTINCT detention_facility_code, stint_id
    FROM detention_stints
    WHERE NOT likely_duplicate AND stint_id IS NOT NULL AND detention_facility_code ILIKE '%HOLD'
)
SELECT detention_facility_code,
       row_number() OVER (room ORDER BY sha256('review:' || stint_id))::INTEGER AS draw_no,
       stint_id,
       count(*) OVER room / least(count(*) OVER room, 20) AS weight
FROM candidates
WINDOW room AS (PARTITION BY detention_facility_code)
QUALIFY draw_no <= 20
