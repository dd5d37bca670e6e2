WITH holds AS (
    SELECT unique_identifier, stint_id, detention_facility_code,
           book_in_date_time AS book_in, book_out_date_time AS book_out
    FROM detention_stints
    WHERE NOT likely_duplicate AND unique_identifier IS NOT NULL
      AND detention_facility_code ILIKE '%HOLD' AND book_out >= book_in
), starts AS (
    SELECT DISTINCT unique_identifier, book_in AS chain_start
    FROM holds h
    WHERE NOT EXISTS (
        FROM holds other
        WHERE other.unique_identifier = h.unique_identifier
          AND other.book_in < h.book_in AND h.book_in <= other.book_out + INTERVAL 2 HOUR
    )
), chains AS (
    SELECT h.unique_identifier, chain_start,
           max(book_out) AS chain_end,
           count(DISTINCT stint_id) AS stints,
           count(DISTINCT detention_facility_code) AS rooms,
           epoch(chain_end - chain_start) / 3600 AS chain_hours,
           max(epoch(book_out - book_in)) / 3600 AS longest_hours,
           if(chain_end < TIMESTAMP '2025-06-24', 12, 72) AS limit_hours
    FROM holds h
    ASOF JOIN starts s ON h.unique_identifier = s.unique_identifier AND book_in >= chain_start
    GROUP BY h.unique_identifier, chain_start
)
SELECT * EXCLUDE (limit_hours), chain_hours >= limit_hours AND longest_hours < limit_hours AS hidden_breach
FROM chains
WHERE stints >= 2
