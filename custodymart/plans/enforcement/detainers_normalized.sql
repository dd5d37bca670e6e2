WITH categories AS (
    SELECT lpad(trim(code, ' '), 4, '0') AS offense_code, min(category) AS offense_category
    FROM offense_codes
    WHERE regexp_full_match(trim(code, ' '), '[0-9]{1,4}')
    GROUP BY 1
), cleaned AS (
    SELECT *,
           trim(lifted_text, ' ') AS typed,
           CASE WHEN regexp_full_match(typed, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                    THEN try_cast(typed AS TIMESTAMP)
                WHEN regexp_full_match(typed, '\d\d/\d\d/\d{4}') THEN try_strptime(typed, '%m/%d/%Y')
           END AS lifted_at,
           trim(most_serious_conviction_code, ' ') AS written,
           if(regexp_full_match(written, '[0-9]{1,4}'), lpad(written, 4, '0'), NULL) AS offense_code
    FROM detainers
)
SELECT detainer_id, unique_identifier, prepare_date,
       nullif(upper(trim(regexp_replace(jail_name, '[\pZ\t-\r\x85]+', ' ', 'g'), ' ')), '') AS jail_name,
       lifted_at,
       coalesce(typed <> '', false) AND lifted_at IS NULL AS lifted_unparsed,
       offense_code, offense_category
FROM cleaned
LEFT JOIN categories USING (offense_code)
