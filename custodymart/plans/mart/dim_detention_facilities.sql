WITH measured AS (
    SELECT *,
           epoch(book_out_date_time - book_in_date_time) / 86400 AS days_held,
           year(book_in_date_time) - birth_year AS age
    FROM detention_stints
), profiles AS (
    SELECT detention_facility_code,
           detention_facility AS detention_facility_name,
           state AS detention_facility_state,
           count(*) FILTER (starts_with(book_in_criminality, '1')) / count(*) AS pct_non_criminal,
           count(DISTINCT unique_identifier) AS total_unique_people,
           count(DISTINCT unique_identifier) FILTER (age < 18) AS children,
           count(DISTINCT unique_identifier) FILTER (age > 70) AS elderly_over_70,
           avg(days_held) AS average_days,
           max(days_held) AS max_days,
           min(book_in_date_time) AS earliest_book_in_time_in_data,
           max(book_out_date_time) AS latest_book_out_time_in_data,
           count(*) FILTER (final_order_yes_no = 'YES') / count(*) AS pct_final_order_given
    FROM measured
    GROUP BY ALL
), head_counts AS (
    SELECT detention_facility_code AS code,
           avg(n_detained) AS average_daily_population, max(n_detained) AS max_daily_population
    FROM facility_population
    GROUP BY ALL
)
SELECT * EXCLUDE (code)
FROM profiles
LEFT JOIN head_counts ON code IS NOT DISTINCT FROM detention_facility_code
