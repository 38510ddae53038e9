SELECT flight_id, CAST(floor(CRSDepTime / 100) AS BIGINT) AS hour,
       CAST(CASE WHEN Month BETWEEN 6 AND 8 THEN 1 ELSE 0 END AS INTEGER) AS is_summer,
       CAST(CASE WHEN Month IN (11, 12) THEN 1 ELSE 0 END AS INTEGER) AS is_holiday_season,
       CAST(CASE WHEN floor(CRSDepTime / 100) < 6 THEN 0 WHEN floor(CRSDepTime / 100) < 12 THEN 1
                 WHEN floor(CRSDepTime / 100) < 18 THEN 2 ELSE 3 END AS INTEGER) AS time_of_day
FROM clean_flights
