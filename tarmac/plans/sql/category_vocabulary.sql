WITH codes AS (
  SELECT 'Operating_Airline' AS column_name, Operating_Airline AS category FROM clean_flights
  UNION ALL SELECT 'Origin', Origin FROM clean_flights
  UNION ALL SELECT 'Dest', Dest FROM clean_flights
), counted AS (
  SELECT column_name, category, count(*) AS n_rows FROM codes GROUP BY 1, 2
)
SELECT column_name, category, n_rows,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, category) - 1 AS DOUBLE) AS idx
FROM counted
