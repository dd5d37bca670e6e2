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
), rooms AS (
    SELECT DISTINCT detention_facility_code, state,
           lower(array_to_string(regexp_extract_all(detention_facility, '[A-Za-z0-9]+'), ' ')) AS words
    FROM detention_stints
    ANTI JOIN holdroom_office_xwalk ON holdroom_detention_facility_code = detention_facility_code
    WHERE detention_facility_code ILIKE '%HOLD'
), towns AS (
    SELECT *, lower(array_to_string(regexp_extract_all(city, '[A-Za-z0-9]+'), ' ')) AS town
    FROM keyed_offices
)
SELECT detention_facility_code, office_id, min(office_name) AS office_name,
       count(*) OVER (PARTITION BY detention_facility_code) AS candidates
FROM rooms
JOIN towns USING (state)
WHERE town <> '' AND contains(' ' || words || ' ', ' ' || town || ' ')
GROUP BY detention_facility_code, office_id
