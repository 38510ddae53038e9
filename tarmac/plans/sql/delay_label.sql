SELECT flight_id, ArrDelay, CAST(CASE WHEN ArrDelay > 25 THEN 1 ELSE 0 END AS INTEGER) AS delayed
FROM clean_flights
