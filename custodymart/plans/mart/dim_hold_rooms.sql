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
), keyed_research AS (
    SELECT digest[1:8] || '-' || digest[9:12] || '-5' || digest[14:16] || '-'
           || translate(digest[17], '0123456789abcdef', '89ab89ab89ab89ab')
           || digest[18:20] || '-' || digest[21:32] AS research_id,
           * EXCLUDE (digest)
    FROM (
        SELECT *, sha1(unhex('12345678123456781234567812345678')
                       || encode(coalesce(holdroom_detention_facility_code, 'nan'))) AS digest
        FROM holdroom_research
    )
), hold_rows AS (
    SELECT *,
           epoch(book_out_date_time - book_in_date_time) / 3600 AS hours_held,
           CASE WHEN book_out_date_time < TIMESTAMP '2025-06-24' THEN 12 ELSE 72 END AS limit_hours,
           year(book_in_date_time) - birth_year AS age
    FROM detention_stints
    WHERE detention_facility_code ILIKE '%HOLD'
), rooms AS (
    SELECT detention_facility_code,
           detention_facility AS detention_facility_name,
           state AS detention_facility_state,
           count(DISTINCT stint_id) AS total_times_used,
           count(DISTINCT stint_id) FILTER (year(book_in_date_time) < 2025) AS total_times_used_before_2025,
           count(DISTINCT stint_id) FILTER (year(book_in_date_time) >= 2025) AS total_times_used_since_2025,
           count(DISTINCT unique_identifier) AS total_unique_people,
           count(DISTINCT unique_identifier) FILTER (age < 18) AS children,
           count(DISTINCT unique_identifier) FILTER (age > 70) AS elderly_over_70,
           count(DISTINCT stint_id) FILTER (hours_held >= 12 AND limit_hours = 12)
               AS violations_over_12_hours_before_waiver,
           count(DISTINCT stint_id) FILTER (hours_held >= 72) AS violations_over_72_hours,
           count(DISTINCT stint_id) FILTER (hours_held >= 72 AND limit_hours = 72)
               AS violations_over_72_hours_post_waiver,
           avg(hours_held) AS average_hours_imprisoned,
           count(DISTINCT stint_id) FILTER (hours_held >= 7 * 24) AS imprisoned_over_7_days,
           count(DISTINCT stint_id) FILTER (hours_held >= 30 * 24) AS imprisoned_over_30_days
    FROM hold_rows
    GROUP BY ALL
), office AS (
    SELECT DISTINCT ON (code) holdroom_detention_facility_code AS code, office_id, address, city, state, zip
    FROM holdroom_office_xwalk
    JOIN keyed_offices USING (office_id)
    ORDER BY ALL DESC NULLS LAST
), research AS (
    SELECT DISTINCT ON (code) holdroom_detention_facility_code AS code,
           research_id, address, address_city, address_state, address_zip
    FROM keyed_research
    ORDER BY ALL DESC NULLS LAST
)
SELECT rooms.*,
       coalesce(office.address, research.address) AS holdroom_address,
       coalesce(office.city, research.address_city) AS holdroom_city,
       coalesce(office.state, research.address_state) AS holdroom_state,
       coalesce(office.zip, research.address_zip) AS holdroom_zip,
       CASE WHEN office_id IS NOT NULL THEN 'DPP ICE office web scrape'
            WHEN research_id IS NOT NULL THEN 'Research'
            ELSE 'Research Incomplete' END AS source_of_holdroom_location_information,
       office_id,
       research_id
FROM rooms
LEFT JOIN office ON office.code = detention_facility_code
LEFT JOIN research ON research.code = detention_facility_code
