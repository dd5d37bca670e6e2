WITH reports AS (
    SELECT detention_facility_code, population_date, max(n_detained) AS n_detained
    FROM facility_population
    WHERE detention_facility_code IS NOT NULL AND population_date IS NOT NULL AND n_detained >= 0
    GROUP BY ALL
), expected AS (
    SELECT detention_facility_code, unnest(generate_series(
        min(population_date), (SELECT max(population_date) FROM reports), INTERVAL 1 DAY
    ))::DATE AS population_date
    FROM reports
    GROUP BY detention_facility_code
), missed AS (
    SELECT *, population_date - row_number() OVER (
        PARTITION BY detention_facility_code ORDER BY population_date
    )::INTEGER AS run
    FROM expected
    ANTI JOIN reports USING (detention_facility_code, population_date)
)
SELECT detention_facility_code,
       min(population_date) AS gap_start,
       max(population_date) AS gap_end,
       count(*)::INTEGER AS missing_days,
       gap_end = (SELECT max(population_date) FROM reports) AS ongoing
FROM missed
GROUP BY detention_facility_code, run
