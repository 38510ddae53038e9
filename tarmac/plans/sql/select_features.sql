SELECT flight_id, Month, DayOfWeek, CRSDepTime, Distance, DepDelay,
       CAST(floor(CRSDepTime / 100) AS BIGINT) AS hour, Operating_Airline, Origin, Dest,
       CAST(CASE WHEN ArrDelay > 25 THEN 1 ELSE 0 END AS INTEGER) AS delayed
FROM clean_flights
