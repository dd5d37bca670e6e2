WITH keyed_research AS (
    SELECT digest[1:8] || '-' || digest[9:12] || '-5' || digest[14:16] || '-'
           || translate(digest[17], '0123456789abcdef', '89ab89ab89ab89ab')
           || digest[18:20] || '-' || digest[21:32] AS research_id,
           * EXCLUDE (digest)
    FROM (
        SELECT *, sha1(unhex('12345678123456781234567812345678')
                       || encode(coalesce(holdroom_detention_facility_code, 'nan'))) AS digest
        FROM holdroom_research
    )
)
SELECT * FROM keyed_research
