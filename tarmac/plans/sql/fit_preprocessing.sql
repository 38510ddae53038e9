WITH split AS (
  SELECT *, CAST('0x' || substr(md5('42:' || CAST(flight_id AS VARCHAR)), 1, 8) AS BIGINT) < 0.8 * 4294967296 AS is_train
  FROM clean_flights
), codes AS (
  SELECT 'Operating_Airline' AS column_name, Operating_Airline AS category FROM split WHERE is_train
  UNION ALL SELECT 'Origin', Origin FROM split WHERE is_train
  UNION ALL SELECT 'Dest', Dest FROM split WHERE is_train
), vocab AS (
  SELECT column_name, category,
         CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) - 1 AS DOUBLE) AS idx
  FROM codes GROUP BY 1, 2
), unseen AS (
  SELECT column_name, CAST(count(*) AS DOUBLE) AS idx FROM vocab GROUP BY 1
), slots AS (
  SELECT c.flight_id, c.is_train, CAST(c.Month AS DOUBLE) AS s0, CAST(c.DayOfWeek AS DOUBLE) AS s1,
         CAST(c.CRSDepTime AS DOUBLE) AS s2, c.Distance AS s3, CAST(c.DepDelay AS DOUBLE) AS s4,
         floor(c.CRSDepTime / 100) AS s5,
         coalesce(a.idx, (SELECT idx FROM unseen WHERE column_name = 'Operating_Airline')) AS s6,
         coalesce(o.idx, (SELECT idx FROM unseen WHERE column_name = 'Origin')) AS s7,
         coalesce(d.idx, (SELECT idx FROM unseen WHERE column_name = 'Dest')) AS s8
  FROM split c
  LEFT JOIN vocab a ON a.column_name = 'Operating_Airline' AND a.category = c.Operating_Airline
  LEFT JOIN vocab o ON o.column_name = 'Origin' AND o.category = c.Origin
  LEFT JOIN vocab d ON d.column_name = 'Dest' AND d.category = c.Dest
), sd AS (
  SELECT stddev_samp(s0) AS d0, stddev_samp(s1) AS d1, stddev_samp(s2) AS d2, stddev_samp(s3) AS d3,
         stddev_samp(s4) AS d4, stddev_samp(s5) AS d5, stddev_samp(s6) AS d6, stddev_samp(s7) AS d7,
         stddev_samp(s8) AS d8
  FROM slots WHERE is_train
)
SELECT flight_id, is_train,
       [CASE WHEN d0 = 0 THEN 0.0 ELSE s0 / d0 END, CASE WHEN d1 = 0 THEN 0.0 ELSE s1 / d1 END,
        CASE WHEN d2 = 0 THEN 0.0 ELSE s2 / d2 END, CASE WHEN d3 = 0 THEN 0.0 ELSE s3 / d3 END,
        CASE WHEN d4 = 0 THEN 0.0 ELSE s4 / d4 END, CASE WHEN d5 = 0 THEN 0.0 ELSE s5 / d5 END,
        CASE WHEN d6 = 0 THEN 0.0 ELSE s6 / d6 END, CASE WHEN d7 = 0 THEN 0.0 ELSE s7 / d7 END,
        CASE WHEN d8 = 0 THEN 0.0 ELSE s8 / d8 END] AS features
FROM slots, sd
