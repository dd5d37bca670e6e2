WITH kept AS (
    SELECT stay_id, stint_id, detention_facility_code AS code,
           book_in_date_time AS book_in, book_out_date_time AS book_out,
           count(book_out) OVER (PARTITION BY stay_id, stint_id) = 0 AS never_closed
    FROM detention_stints
    WHERE NOT likely_duplicate
      AND stay_id IS NOT NULL AND stint_id IS NOT NULL AND code IS NOT NULL AND book_in IS NOT NULL
), moves AS (
    SELECT stay_id, unnest([book_in, book_out]) AS moment, unnest([1, -1]) AS change
    FROM kept
    WHERE book_out > book_in
), stretches AS (
    SELECT stay_id, sum(sum(change)) OVER by_time AS running, epoch(lead(moment) OVER by_time - moment) AS span
    FROM moves
    GROUP BY stay_id, moment
    WINDOW by_time AS (PARTITION BY stay_id ORDER BY moment)
)
SELECT stay_id,
       count(DISTINCT stint_id) AS stints,
       count(DISTINCT code) AS facilities,
       min(book_in) AS first_book_in,
       max(book_out) AS last_book_out,
       first(code ORDER BY book_in, code) AS first_facility,
       last(code ORDER BY book_in, code) AS last_facility,
       bool_or(never_closed) AS has_open_stint,
       (SELECT coalesce(sum(span), 0) / 3600 FROM stretches s WHERE s.stay_id = k.stay_id AND running > 0)
           AS custody_hours
FROM kept k
GROUP BY stay_id
