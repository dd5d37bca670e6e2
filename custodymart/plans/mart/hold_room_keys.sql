WITH rooms AS (
    SELECT DISTINCT detention_facility_code,
           sha1(unhex('87654321432167894321678943216789') || encode(upper(detention_facility_code))) AS digest
    FROM detention_stints
    WHERE detention_facility_code ILIKE '%HOLD'
)
SELECT detention_facility_code,
       digest[1:8] || '-' || digest[9:12] || '-5' || digest[14:16] || '-'
           || translate(digest[17], '0123456789abcdef', '89ab89ab89ab89ab')
           || digest[18:20] || '-' || digest[21:32] AS hold_room_id
FROM rooms
