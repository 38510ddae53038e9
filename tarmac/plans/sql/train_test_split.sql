SELECT flight_id,
       CAST('0x' || substr(md5('42:' || CAST(flight_id AS VARCHAR)), 1, 8) AS BIGINT) < 0.8 * 4294967296 AS is_train
FROM clean_flights
