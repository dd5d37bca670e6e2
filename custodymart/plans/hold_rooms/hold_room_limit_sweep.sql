WITH merged AS (
    SELECT detention_facility_code, stint_id,
           min(book_in_date_time) AS book_in, max(book_out_date_time) AS book_out
    FROM detention_stints
    WHERE NOT likely_duplicate AND stint_id IS NOT NULL AND detention_facility_code ILIKE '%HOLD'
    GROUP BY detention_facility_code, stint_id
), trials AS (
    SELECT date_trunc('quarter', book_out)::DATE AS quarter_start,
           unnest([12, 24, 48, 72, 168, 720]) AS limit_hours,
           epoch(book_out - book_in) / 3600 AS hours_held
    FROM merged
    WHERE book_in IS NOT NULL AND book_out IS NOT NULL
)
SELECT quarter_start, limit_hours,
       count(*) AS stints,
       count(*) FILTER (hours_held >= limit_hours) AS breaches,
       breaches / stints AS breach_share,
       coalesce(sum(hours_held - limit_hours) FILTER (hours_held >= limit_hours), 0) AS excess_hours
FROM trials
GROUP BY quarter_start, limit_hours
