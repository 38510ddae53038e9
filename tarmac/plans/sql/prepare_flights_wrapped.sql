SELECT * FROM clean_flights_wrapped
