WITH pairs AS (
  SELECT 'Operated_or_Branded_Code_Share_Partners' AS column_name,
         Operated_or_Branded_Code_Share_Partners AS category, ArrDelay FROM clean_flights
  UNION ALL SELECT 'Operating_Airline', Operating_Airline, ArrDelay FROM clean_flights
  UNION ALL SELECT 'Origin', Origin, ArrDelay FROM clean_flights
  UNION ALL SELECT 'Dest', Dest, ArrDelay FROM clean_flights
)
SELECT column_name, category, count(*) AS n_flights,
       CAST(sum(CASE WHEN ArrDelay > 15 THEN 1 ELSE 0 END) AS BIGINT) AS n_delayed,
       sum(CASE WHEN ArrDelay > 15 THEN 1 ELSE 0 END) / count(*) AS delayed_share
FROM pairs GROUP BY 1, 2
