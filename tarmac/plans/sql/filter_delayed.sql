SELECT * FROM clean_flights WHERE ArrDelay > 15
