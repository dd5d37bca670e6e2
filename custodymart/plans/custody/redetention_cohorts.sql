WITH stays AS (
    SELECT unique_identifier AS person, stay_id, min(book_in_date_time) AS began, max(book_out_date_time) AS ended
    FROM detention_stints
    WHERE NOT likely_duplicate AND person IS NOT NULL AND stay_id IS NOT NULL AND book_in_date_time IS NOT NULL
    GROUP BY ALL
), first_stays AS (
    SELECT DISTINCT ON (person) * FROM stays ORDER BY began, stay_id
), released AS (
    SELECT ended, epoch((
        SELECT min(s.began) FROM stays s WHERE s.person = f.person AND s.stay_id <> f.stay_id AND s.began > f.ended
    ) - ended) / 86400 AS days_free
    FROM first_stays f
    WHERE ended IS NOT NULL
)
SELECT date_trunc('month', ended)::DATE AS release_month,
       count(*) AS people,
       count(*) FILTER (days_free <= 30) AS back_in_30_days,
       count(*) FILTER (days_free <= 180) AS back_in_180_days,
       count(*) FILTER (days_free <= 365) AS back_in_365_days
FROM released
GROUP BY ALL
