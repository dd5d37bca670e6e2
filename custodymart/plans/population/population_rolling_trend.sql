WITH reports AS (
    SELECT detention_facility_code, population_date, max(n_detained) AS n_detained
    FROM facility_population
    WHERE detention_facility_code IS NOT NULL AND population_date IS NOT NULL AND n_detained >= 0
    GROUP BY ALL
), history AS (
    SELECT r.*, past.n_detained AS past_count, r.population_date - past.population_date AS days_back
    FROM reports r
    JOIN reports past USING (detention_facility_code)
    WHERE days_back >= 0
)
SELECT detention_facility_code, population_date, n_detained,
       avg(past_count) FILTER (days_back <= 6) AS average_7_days,
       CASE WHEN count(*) FILTER (days_back BETWEEN 1 AND 28) >= 14
            THEN median(past_count) FILTER (days_back BETWEEN 1 AND 28) END AS baseline,
       coalesce(n_detained >= 2 * baseline AND n_detained >= baseline + 10, false) AS surge,
       count(*) FILTER (days_back > 0 AND past_count >= n_detained) = 0 AS record_high
FROM history
GROUP BY detention_facility_code, population_date, n_detained
