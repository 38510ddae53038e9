SELECT flight_id, Month, DayOfWeek, CAST(CRSDepTime AS INTEGER) AS CRSDepTime, Distance,
       CAST(DepDelay AS INTEGER) AS DepDelay, Operating_Airline, Origin, Dest, CAST(NULL AS VARCHAR) AS error
FROM (SELECT * FROM clean_flights ORDER BY flight_id LIMIT 1000)
