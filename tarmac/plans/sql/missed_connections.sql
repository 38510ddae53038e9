WITH legs AS (
  SELECT flight_id, OriginAirportID, DestAirportID, Marketing_Airline_Network AS brand,
         epoch(FlightDate) / 60 + floor(CRSDepTime / 100) * 60 + CRSDepTime % 100 AS leaves,
         epoch(FlightDate) / 60 + floor(CRSArrTime / 100) * 60 + CRSArrTime % 100
           + CASE WHEN CRSArrTime < CRSDepTime THEN 1440 ELSE 0 END AS arrives,
         CASE WHEN NOT isnan(DepDelay) THEN DepDelay END AS DepDelay,
         CASE WHEN NOT isnan(ArrDelay) THEN ArrDelay END AS ArrDelay
  FROM current_legs
)
SELECT a.flight_id, count(*) AS n_connections,
       count(*) FILTER (b.DepDelay IS NULL OR b.leaves + b.DepDelay < a.arrives + a.ArrDelay + 30) AS n_missed
FROM legs AS a JOIN legs AS b
  ON b.OriginAirportID = a.DestAirportID AND b.brand = a.brand AND b.leaves BETWEEN a.arrives + 45 AND a.arrives + 180
WHERE a.ArrDelay IS NOT NULL
GROUP BY a.flight_id
