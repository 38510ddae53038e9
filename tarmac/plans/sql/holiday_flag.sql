SELECT flight_id, Month, CAST(CASE WHEN Month IN (11, 12) THEN 1 ELSE 0 END AS INTEGER) AS is_holiday_season
FROM clean_flights
