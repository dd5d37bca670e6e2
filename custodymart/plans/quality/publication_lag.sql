WITH first_seen AS (
    SELECT date_trunc('month', min(book_in_date_time))::DATE AS book_in_month,
           date_diff('month', book_in_month, min(published_at)::DATE)::INTEGER AS months_later,
           date_diff('month', book_in_month, any_value(last_release))::INTEGER AS months_observed
    FROM detention_stints, (SELECT max(published_at)::DATE AS last_release FROM detention_stints)
    WHERE NOT likely_duplicate AND stint_id IS NOT NULL AND book_in_date_time IS NOT NULL
    GROUP BY stint_id
), counts AS (
    SELECT book_in_month, months_later, count(*) AS stints, months_observed, months_observed >= 12 AS mature
    FROM first_seen
    GROUP BY ALL
), expected AS (
    SELECT *, if(mature, 1, (
        SELECT avg((months_later <= c.months_observed)::INTEGER) FROM first_seen WHERE months_observed >= 12
    )) AS expected_share
    FROM counts c
)
SELECT *, expected_share * (
    SELECT avg((months_later <= e.months_later)::INTEGER) FROM first_seen WHERE book_in_month = e.book_in_month
) AS known_share
FROM expected e
