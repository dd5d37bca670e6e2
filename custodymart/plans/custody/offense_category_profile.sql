WITH categories AS (
    SELECT lpad(trim(code, ' '), 4, '0') AS offense_code, min(category) AS offense_category
    FROM offense_codes
    WHERE regexp_full_match(trim(code, ' '), '[0-9]{1,4}')
    GROUP BY 1
), classified AS (
    SELECT year(book_in_date_time)::INTEGER AS book_in_year, unique_identifier, stint_id,
           if(coalesce(written, '') = '', 'No conviction recorded', coalesce(offense_category, 'Unmapped')) AS category
    FROM (SELECT *, trim(most_serious_conviction_code, ' ') AS written FROM detention_stints)
    LEFT JOIN categories ON offense_code = if(regexp_full_match(written, '[0-9]{1,4}'), lpad(written, 4, '0'), NULL)
    WHERE NOT likely_duplicate AND book_in_date_time IS NOT NULL AND unique_identifier IS NOT NULL
)
SELECT book_in_year, category,
       count(DISTINCT unique_identifier) AS people,
       count(DISTINCT stint_id) AS stints,
       people / (SELECT count(DISTINCT unique_identifier) FROM classified WHERE book_in_year = c.book_in_year)
           AS people_share
FROM classified c
GROUP BY book_in_year, category
