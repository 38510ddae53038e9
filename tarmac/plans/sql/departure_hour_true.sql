SELECT flight_id, CRSDepTime, CAST(floor(CRSDepTime / 60) AS BIGINT) AS hour FROM clean_flights
