WITH keyed_offices AS (
    SELECT digest[1:8] || '-' || digest[9:12] || '-5' || digest[14:16] || '-'
           || translate(digest[17], '0123456789abcdef', '89ab89ab89ab89ab')
           || digest[18:20] || '-' || digest[21:32] AS office_id,
           * EXCLUDE (digest)
    FROM (
        SELECT *, sha1(unhex('12345678123456781234567812345678') || encode(concat_ws(
            '_', coalesce(office_name, 'nan'), coalesce(city, 'nan'), coalesce(state, 'nan')))) AS digest
        FROM offices
    )
), hold_rows AS (
    SELECT *,
           epoch(book_out_date_time - book_in_date_time) / 3600 AS hours_held,
           CASE WHEN book_out_date_time < TIMESTAMP '2025-06-24' THEN 12 ELSE 72 END AS limit_hours,
           year(book_in_date_time) - birth_year AS age
    FROM detention_stints
    WHERE detention_facility_code ILIKE '%HOLD'
), office AS (
    SELECT DISTINCT ON (code) holdroom_detention_facility_code AS code, office_id, address, city, state, zip
    FROM holdroom_office_xwalk
    JOIN keyed_offices USING (office_id)
    ORDER BY ALL DESC NULLS LAST
), research AS (
    SELECT DISTINCT ON (code)
           holdroom_detention_facility_code AS code, address, address_city, address_state, address_zip
    FROM holdroom_research
    ORDER BY ALL DESC NULLS LAST
)
SELECT detention_facility_code,
       count(DISTINCT stint_id) AS times_used,
       count(DISTINCT stint_id) FILTER (hours_held >= limit_hours) AS breaches,
       max(book_in_date_time) AS last_book_in,
       CASE WHEN office.code IS NOT NULL THEN 'DPP ICE office web scrape'
            WHEN research.code IS NOT NULL THEN 'Research'
            ELSE 'Research Incomplete' END AS source_of_holdroom_location_information,
       concat_ws(
           ', ',
           if(trim(coalesce(office.address, research.address, ''), ' ') = '', 'address', NULL),
           if(trim(coalesce(office.city, address_city, ''), ' ') = '', 'city', NULL),
           if(trim(coalesce(office.state, address_state, ''), ' ') = '', 'state', NULL),
           if(trim(coalesce(office.zip, address_zip, ''), ' ') = '', 'zip', NULL)
       ) AS missing_fields
FROM hold_rows
LEFT JOIN office ON office.code = detention_facility_code
LEFT JOIN research ON research.code = detention_facility_code
WHERE missing_fields <> ''
GROUP BY ALL
