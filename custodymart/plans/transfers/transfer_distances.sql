WITH places AS (
    SELECT DISTINCT ON (code) detention_facility_code AS code, radians(latitude) AS lat, radians(longitude) AS lon
    FROM facility_locations
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    ORDER BY latitude, longitude
), distances AS (
    SELECT a.code AS origin, b.code AS destination,
           2 * 6371 * asin(sqrt(least(1,
               sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))) AS km
    FROM places a, places b
), bookings AS (
    SELECT *, lag(code) OVER stay AS previous_code, first(code) OVER stay AS first_code
    FROM (
        SELECT DISTINCT stay_id, book_in_date_time AS book_in, detention_facility_code AS code
        FROM detention_stints
        WHERE NOT likely_duplicate AND stay_id IS NOT NULL AND book_in IS NOT NULL AND code IS NOT NULL
    )
    WINDOW stay AS (PARTITION BY stay_id ORDER BY book_in, code)
)
SELECT stay_id, first_code,
       last(code ORDER BY book_in, code) AS last_code,
       count(*) FILTER (previous_code <> code) AS transfers,
       count(*) FILTER (previous_code <> code AND leg.km IS NULL) AS unmeasured_transfers,
       sum(leg.km) FILTER (previous_code <> code) AS total_km,
       last(away.km ORDER BY book_in, code) AS final_km,
       first(code ORDER BY away.km DESC, code) FILTER (away.km IS NOT NULL) AS farthest_code,
       max(away.km) AS farthest_km
FROM bookings
LEFT JOIN distances leg ON leg.origin = previous_code AND leg.destination = code
LEFT JOIN distances away ON away.origin = first_code AND away.destination = code
GROUP BY stay_id, first_code
HAVING transfers > 0
