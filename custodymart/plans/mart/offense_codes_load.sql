SELECT count(*) AS row_count, count(DISTINCT code) AS distinct_codes
FROM offense_codes
