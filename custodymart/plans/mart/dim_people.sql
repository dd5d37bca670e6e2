WITH custody AS (
    SELECT unique_identifier,
           last(gender ORDER BY published_at, gender) FILTER (gender IS NOT NULL) AS gender,
           last(citizenship_country ORDER BY published_at, citizenship_country)
               FILTER (citizenship_country IS NOT NULL) AS citizenship_country,
           count(DISTINCT stay_id) AS stays,
           count(DISTINCT stint_id) AS stints,
           count(DISTINCT detention_facility_code) AS facilities,
           count(DISTINCT stint_id) FILTER (
               detention_facility_code ILIKE '%HOLD' AND book_out_date_time
                   >= book_in_date_time + to_hours(if(book_out_date_time < TIMESTAMP '2025-06-24', 12, 72))
           ) AS breaches,
           min(book_in_date_time)::DATE AS first_book_in,
           max(book_out_date_time) AS last_book_out
    FROM detention_stints
    GROUP BY ALL
), births AS (
    SELECT unique_identifier,
           last(birth_year ORDER BY published_at, birth_year) AS birth_year,
           count(DISTINCT birth_year) AS birth_years
    FROM (FROM detention_stints UNION ALL BY NAME FROM arrests)
    WHERE birth_year IS NOT NULL
    GROUP BY ALL
), arrested AS (
    SELECT unique_identifier, count(*) AS arrest_records, min(apprehension_date_time)::DATE AS first_arrest
    FROM arrests
    GROUP BY ALL
), requested AS (
    SELECT unique_identifier, count(*) AS detainer_records, min(prepare_date) AS first_request
    FROM detainers
    GROUP BY ALL
)
SELECT unique_identifier, gender, citizenship_country, birth_year,
       coalesce(birth_years, 0) AS birth_years,
       coalesce(detainer_records, 0) AS detainer_records,
       coalesce(arrest_records, 0) AS arrest_records,
       coalesce(stays, 0) AS stays,
       coalesce(stints, 0) AS stints,
       coalesce(facilities, 0) AS facilities,
       coalesce(breaches, 0) AS breaches,
       least(first_book_in, first_arrest, first_request) AS first_seen,
       last_book_out
FROM custody
FULL JOIN arrested USING (unique_identifier)
FULL JOIN requested USING (unique_identifier)
LEFT JOIN births USING (unique_identifier)
WHERE unique_identifier IS NOT NULL
