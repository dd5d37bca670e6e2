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
), overseers AS (
    SELECT DISTINCT ON (code) holdroom_detention_facility_code AS code,
           office_id, if(sub_office, field_office_name, office_name) AS field_office
    FROM holdroom_office_xwalk
    JOIN keyed_offices USING (office_id)
    ORDER BY ALL DESC NULLS LAST
), totals AS (
    SELECT field_office,
           count(DISTINCT detention_facility_code) AS hold_rooms,
           count(DISTINCT stint_id) AS times_used,
           count(DISTINCT unique_identifier) AS people,
           count(DISTINCT stint_id) FILTER (hours_held >= limit_hours) AS breaches
    FROM hold_rows
    LEFT JOIN overseers ON code = detention_facility_code
    GROUP BY field_office
)
SELECT *,
       breaches / nullif(times_used, 0) AS breach_share,
       CASE WHEN field_office IS NOT NULL THEN (
           SELECT 1 + count(*) FROM totals other WHERE other.field_office IS NOT NULL AND other.breaches > t.breaches
       ) END::INTEGER AS rank_no
FROM totals t
