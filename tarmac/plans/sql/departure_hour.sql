SELECT flight_id, CRSDepTime, CAST(floor(CRSDepTime / 100) AS BIGINT) AS hour FROM clean_flights
