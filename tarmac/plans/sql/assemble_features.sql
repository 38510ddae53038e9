WITH codes AS (
  SELECT 'Operating_Airline' AS column_name, Operating_Airline AS category FROM clean_flights
  UNION ALL SELECT 'Origin', Origin FROM clean_flights
  UNION ALL SELECT 'Dest', Dest FROM clean_flights
), vocab AS (
  SELECT column_name, category,
         CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) - 1 AS DOUBLE) AS idx
  FROM codes GROUP BY 1, 2
)
SELECT c.flight_id,
       [CAST(c.Month AS DOUBLE), CAST(c.DayOfWeek AS DOUBLE), CAST(c.CRSDepTime AS DOUBLE), c.Distance,
        CAST(c.DepDelay AS DOUBLE), floor(c.CRSDepTime / 100), a.idx, o.idx, d.idx] AS features_raw
FROM clean_flights c
JOIN vocab a ON a.column_name = 'Operating_Airline' AND a.category = c.Operating_Airline
JOIN vocab o ON o.column_name = 'Origin' AND o.category = c.Origin
JOIN vocab d ON d.column_name = 'Dest' AND d.category = c.Dest
