SELECT flight_id, Month, CAST(CASE WHEN Month BETWEEN 6 AND 8 THEN 1 ELSE 0 END AS INTEGER) AS is_summer
FROM clean_flights
