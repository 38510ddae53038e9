SELECT DayOfWeek AS day_of_week,
       CASE DayOfWeek WHEN 1 THEN 'Monday' WHEN 2 THEN 'Tuesday' WHEN 3 THEN 'Wednesday'
         WHEN 4 THEN 'Thursday' WHEN 5 THEN 'Friday' WHEN 6 THEN 'Saturday' WHEN 7 THEN 'Sunday' END AS day_name,
       count(*) AS n_delayed
FROM clean_flights WHERE ArrDelay > 15 AND DayOfWeek IS NOT NULL
GROUP BY DayOfWeek ORDER BY DayOfWeek
