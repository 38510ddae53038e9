SELECT CAST('0x' || substr(md5('42:' || CAST(flight_id AS VARCHAR)), 1, 8) AS BIGINT) < 0.8 * 4294967296 AS is_train,
       CAST(CASE WHEN ArrDelay > 25 THEN 1 ELSE 0 END AS INTEGER) AS delayed, count(*) AS n
FROM clean_flights GROUP BY 1, 2
