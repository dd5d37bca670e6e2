WITH requests AS (
    SELECT *, (
        SELECT min(apprehension_date_time)
        FROM arrests a
        WHERE a.unique_identifier = d.unique_identifier
          AND apprehension_date_time::DATE BETWEEN prepare_date AND prepare_date + 90
    ) AS arrested_at
    FROM detainers d
)
SELECT jail_state,
       year(prepare_date)::INTEGER AS prepare_year,
       count(*) AS requests,
       count(*) FILTER (unique_identifier IS NOT NULL AND prepare_date IS NOT NULL) AS linkable,
       count(arrested_at) AS arrested,
       count(*) FILTER (EXISTS (
           FROM detention_stints s
           WHERE NOT likely_duplicate AND s.unique_identifier = r.unique_identifier
             AND book_in_date_time BETWEEN arrested_at AND arrested_at + INTERVAL 168 HOUR
       )) AS detained,
       avg(arrested_at::DATE - prepare_date) AS average_days_to_arrest
FROM requests r
GROUP BY jail_state, prepare_year
