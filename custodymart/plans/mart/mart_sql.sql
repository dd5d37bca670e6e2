SELECT state,
       count(*) AS stint_rows,
       count(DISTINCT unique_identifier) AS people,
       count(*) FILTER (detention_facility_code ILIKE '%HOLD') AS hold_room_rows,
       count(*) FILTER (detention_facility_code IN (
           SELECT detention_facility_code FROM facility_population WHERE n_detained >= 100
       )) AS large_facility_rows
FROM detention_stints
WHERE NOT likely_duplicate
GROUP BY state
