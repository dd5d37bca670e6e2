WITH merged AS (
    SELECT detention_facility_code, stint_id,
           min(book_in_date_time) AS book_in, max(book_out_date_time) AS book_out
    FROM detention_stints
    WHERE NOT likely_duplicate AND stint_id IS NOT NULL AND detention_facility_code IS NOT NULL
    GROUP BY detention_facility_code, stint_id
), months AS (
    SELECT detention_facility_code, book_in, ended,
           unnest(generate_series(date_trunc('month', book_in)::TIMESTAMP, ended, INTERVAL 1 MONTH)) AS began
    FROM (SELECT *, least(book_out, TIMESTAMP '2026-01-01') AS ended FROM merged)
), shares AS (
    SELECT detention_facility_code, began::DATE AS month_start,
           epoch(least(ended, began + INTERVAL 1 MONTH) - greatest(book_in, began)) / 86400 AS days_held
    FROM months
)
SELECT detention_facility_code, month_start,
       count(*) AS stints, sum(days_held) AS bed_days, bed_days / day(last_day(month_start)) AS average_occupancy
FROM shares
WHERE days_held > 0
GROUP BY detention_facility_code, month_start
