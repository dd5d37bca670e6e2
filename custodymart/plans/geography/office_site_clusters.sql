WITH RECURSIVE keyed_offices AS (
    SELECT digest[1:8] || '-' || digest[9:12] || '-5' || digest[14:16] || '-'
           || translate(digest[17], '0123456789abcdef', '89ab89ab89ab89ab')
           || digest[18:20] || '-' || digest[21:32] AS office_id,
           * EXCLUDE (digest)
    FROM (
        SELECT *, sha1(unhex('12345678123456781234567812345678') || encode(concat_ws(
            '_', coalesce(office_name, 'nan'), coalesce(city, 'nan'), coalesce(state, 'nan')))) AS digest
        FROM offices
    )
), uses AS (
    SELECT DISTINCT office_id,
           nullif(lower(trim(regexp_replace(address_full, ' +', ' ', 'g'), ' ')), '') AS building
    FROM keyed_offices
), reached(origin, office_id) AS (
    SELECT office_id, office_id FROM uses
    UNION
    SELECT origin, neighbour.office_id
    FROM reached
    JOIN uses own USING (office_id)
    JOIN uses neighbour ON neighbour.building = own.building
)
SELECT origin AS office_id,
       min(uses.office_id) AS cluster_id,
       count(DISTINCT uses.office_id) AS cluster_offices,
       count(DISTINCT building) AS cluster_addresses
FROM reached
JOIN uses USING (office_id)
GROUP BY origin
