WITH codes AS (
  SELECT 'Operating_Airline' AS column_name, Operating_Airline AS category FROM clean_flights
  UNION ALL SELECT 'Origin', Origin FROM clean_flights
  UNION ALL SELECT 'Dest', Dest FROM clean_flights
), vocab AS (
  SELECT column_name, category,
         CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) - 1 AS DOUBLE) AS idx
  FROM codes GROUP BY 1, 2
), slots AS (
  SELECT CAST(c.Month AS DOUBLE) AS s0, CAST(c.DayOfWeek AS DOUBLE) AS s1, CAST(c.CRSDepTime AS DOUBLE) AS s2,
         c.Distance AS s3, CAST(c.DepDelay AS DOUBLE) AS s4, floor(c.CRSDepTime / 100) AS s5,
         a.idx AS s6, o.idx AS s7, d.idx AS s8
  FROM clean_flights c
  JOIN vocab a ON a.column_name = 'Operating_Airline' AND a.category = c.Operating_Airline
  JOIN vocab o ON o.column_name = 'Origin' AND o.category = c.Origin
  JOIN vocab d ON d.column_name = 'Dest' AND d.category = c.Dest
)
SELECT * FROM (
  SELECT 0 AS slot, 'Month' AS feature, stddev_samp(s0) AS std FROM slots
  UNION ALL SELECT 1, 'DayOfWeek', stddev_samp(s1) FROM slots
  UNION ALL SELECT 2, 'CRSDepTime', stddev_samp(s2) FROM slots
  UNION ALL SELECT 3, 'Distance', stddev_samp(s3) FROM slots
  UNION ALL SELECT 4, 'DepDelay', stddev_samp(s4) FROM slots
  UNION ALL SELECT 5, 'hour', stddev_samp(s5) FROM slots
  UNION ALL SELECT 6, 'Operating_Airline_idx', stddev_samp(s6) FROM slots
  UNION ALL SELECT 7, 'Origin_idx', stddev_samp(s7) FROM slots
  UNION ALL SELECT 8, 'Dest_idx', stddev_samp(s8) FROM slots
)
