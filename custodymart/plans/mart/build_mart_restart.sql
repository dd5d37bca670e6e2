WITH seen AS (
    SELECT 'stopped' AS phase, * FROM detention_stints WHERE published_at < TIMESTAMP '2025-07-01'
    UNION ALL
    SELECT 'restarted', * FROM detention_stints
), facilities AS (
    SELECT DISTINCT phase, detention_facility_code, detention_facility, state FROM seen
), counts AS (
    SELECT phase,
           (SELECT count(*) FROM seen WHERE phase = p.phase) AS raw_detention_stints,
           (SELECT count(*) FROM seen WHERE phase = p.phase AND NOT likely_duplicate) AS fact_stints,
           (SELECT count(*) FROM facilities WHERE phase = p.phase) AS dim_detention_facilities,
           (SELECT count(*) FROM facilities WHERE phase = p.phase AND detention_facility_code ILIKE '%HOLD')
               AS dim_hold_rooms
    FROM (VALUES ('stopped'), ('restarted')) p(phase)
)
SELECT *
FROM counts
UNPIVOT (row_count FOR table_name IN (raw_detention_stints, fact_stints, dim_detention_facilities, dim_hold_rooms))
