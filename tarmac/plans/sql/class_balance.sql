SELECT CAST(CASE WHEN ArrDelay > 25 THEN 1 ELSE 0 END AS INTEGER) AS delayed, count(*) AS n
FROM clean_flights GROUP BY 1
