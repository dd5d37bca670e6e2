WITH kept AS (
    SELECT arrest_id, apprehension_criminality,
           coalesce(nullif(upper(trim(apprehension_aor, ' ')), ''), 'UNKNOWN') AS area,
           date_trunc('month', apprehension_date_time)::DATE AS arrest_month
    FROM arrests
    WHERE apprehension_date_time IS NOT NULL
    QUALIFY unique_identifier IS NULL
         OR arrest_id = min(arrest_id) OVER (PARTITION BY unique_identifier, apprehension_date_time)
), calendar AS (
    SELECT area,
           unnest(generate_series(min(arrest_month), max(arrest_month), INTERVAL 1 MONTH))::DATE AS arrest_month
    FROM kept
    GROUP BY area
), monthly AS (
    SELECT area, arrest_month,
           count(arrest_id) AS arrest_count,
           count(*) FILTER (starts_with(apprehension_criminality, '1')) / nullif(arrest_count, 0) AS pct_non_criminal
    FROM calendar
    LEFT JOIN kept USING (area, arrest_month)
    GROUP BY area, arrest_month
)
SELECT m.*, earlier.arrest_count AS year_before, m.arrest_count / nullif(earlier.arrest_count, 0) AS growth_ratio
FROM monthly m
LEFT JOIN monthly earlier ON earlier.area = m.area AND earlier.arrest_month = m.arrest_month - INTERVAL 1 YEAR
