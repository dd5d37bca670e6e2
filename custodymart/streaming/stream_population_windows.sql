WITH starts AS (
    SELECT *, population_date - unnest(range(28))::INTEGER AS window_start
    FROM facility_population
    WHERE n_detained IS NOT NULL
)
SELECT detention_facility_code, window_start,
       count(*) AS reports, avg(n_detained) AS average_population, max(n_detained) AS max_population
FROM starts
WHERE isodow(window_start) = 1
GROUP BY ALL
