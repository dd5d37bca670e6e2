WITH merged AS (
    SELECT detention_facility_code, stint_id,
           min(book_in_date_time) AS book_in, max(book_out_date_time) AS book_out
    FROM detention_stints
    WHERE NOT likely_duplicate AND stint_id IS NOT NULL AND detention_facility_code IS NOT NULL
    GROUP BY detention_facility_code, stint_id
), reports AS (
    SELECT detention_facility_code, population_date, max(n_detained) AS n_detained
    FROM facility_population
    WHERE detention_facility_code IS NOT NULL AND population_date IS NOT NULL AND n_detained >= 0
    GROUP BY ALL
), compared AS (
    SELECT r.detention_facility_code, population_date, n_detained,
           count(*) FILTER (book_in <= population_date AND (book_out IS NULL OR book_out > population_date)) AS derived,
           n_detained - derived AS gap
    FROM reports r
    LEFT JOIN merged USING (detention_facility_code)
    GROUP BY r.detention_facility_code, population_date, n_detained
)
SELECT detention_facility_code,
       count(*) AS days,
       count(*) FILTER (gap = 0) AS days_equal,
       avg(n_detained) AS average_reported,
       avg(derived) AS average_derived,
       avg(abs(gap)) AS average_absolute_gap,
       first(population_date ORDER BY abs(gap) DESC, population_date) AS worst_date,
       first(gap ORDER BY abs(gap) DESC, population_date) AS worst_gap
FROM compared
GROUP BY detention_facility_code
