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
), entries AS (
    SELECT holdroom_detention_facility_code AS code, office_id, count(*) AS copies
    FROM holdroom_office_xwalk
    GROUP BY ALL
), counted AS (
    SELECT *,
           (SELECT count(*) FROM keyed_offices o WHERE o.office_id = e.office_id) AS office_rows,
           (SELECT count(*) FROM detention_stints WHERE detention_facility_code = e.code) AS stint_rows
    FROM entries e
)
SELECT code AS holdroom_detention_facility_code, office_id, copies, office_rows, stint_rows,
       CASE WHEN code IS NULL OR office_id IS NULL THEN 'incomplete'
            WHEN office_rows = 0 THEN 'dangling'
            WHEN EXISTS (
                FROM counted other
                WHERE other.code = c.code AND other.office_id <> c.office_id AND other.office_rows > 0
            ) THEN 'ambiguous'
            WHEN stint_rows = 0 THEN 'unused'
            ELSE 'ok' END AS status
FROM counted c
