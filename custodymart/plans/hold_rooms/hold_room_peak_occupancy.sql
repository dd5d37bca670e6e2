WITH merged AS (
    SELECT detention_facility_code, stint_id,
           min(book_in_date_time) AS book_in, max(book_out_date_time) AS book_out
    FROM detention_stints
    WHERE NOT likely_duplicate AND stint_id IS NOT NULL AND detention_facility_code ILIKE '%HOLD'
    GROUP BY detention_facility_code, stint_id
), moves AS (
    SELECT detention_facility_code, unnest([book_in, book_out]) AS moment, unnest([1, -1]) AS change
    FROM merged
    WHERE book_out > book_in
), timeline AS (
    SELECT detention_facility_code, moment,
           sum(sum(change)) OVER by_time AS present, lead(moment) OVER by_time AS next_moment
    FROM moves
    GROUP BY detention_facility_code, moment
    WINDOW by_time AS (PARTITION BY detention_facility_code ORDER BY moment)
)
SELECT detention_facility_code,
       max(present)::BIGINT AS peak_occupancy,
       first(moment ORDER BY present DESC, moment) AS first_peak_at,
       sum(epoch(next_moment - moment)) FILTER (present > 0) / 3600 AS occupied_hours
FROM timeline
GROUP BY detention_facility_code
