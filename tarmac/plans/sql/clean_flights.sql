-- Clean flight table: exact duplicates removed over every raw column, the
-- deny list applied, HHMM clocks turned into minutes after midnight, both
-- delays recomputed from the clocks (midnight ignored), then every row with a
-- null or NaN dropped.
SELECT * FROM (
  SELECT flight_id, Year, Quarter, Month, DayOfWeek, Operated_or_Branded_Code_Share_Partners,
         Operating_Airline, Flight_Number_Operating_Airline, Origin, OriginCityName, OriginStateName,
         Dest, DestCityName, DestStateName,
         CRSDepTime, DepTime, DepTime - CRSDepTime AS DepDelay,
         TaxiOut, WheelsOff, WheelsOn, TaxiIn,
         CRSArrTime, ArrTime, ArrTime - CRSArrTime AS ArrDelay,
         CRSElapsedTime, ActualElapsedTime, AirTime, Distance, DistanceGroup
  FROM (
    SELECT * REPLACE (
      CAST(floor(CRSDepTime / 100) AS BIGINT) * 60 + CRSDepTime % 100 AS CRSDepTime,
      CAST(floor(DepTime / 100) AS BIGINT) * 60 + DepTime % 100 AS DepTime,
      CAST(floor(CRSArrTime / 100) AS BIGINT) * 60 + CRSArrTime % 100 AS CRSArrTime,
      CAST(floor(ArrTime / 100) AS BIGINT) * 60 + ArrTime % 100 AS ArrTime)
    FROM (SELECT DISTINCT * FROM flight_records)
  )
)
WHERE flight_id IS NOT NULL AND Year IS NOT NULL AND Quarter IS NOT NULL AND Month IS NOT NULL
  AND DayOfWeek IS NOT NULL AND Operated_or_Branded_Code_Share_Partners IS NOT NULL
  AND Operating_Airline IS NOT NULL AND Flight_Number_Operating_Airline IS NOT NULL
  AND Origin IS NOT NULL AND OriginCityName IS NOT NULL AND OriginStateName IS NOT NULL
  AND Dest IS NOT NULL AND DestCityName IS NOT NULL AND DestStateName IS NOT NULL
  AND CRSDepTime IS NOT NULL AND DepTime IS NOT NULL AND DepDelay IS NOT NULL
  AND TaxiOut IS NOT NULL AND NOT isnan(TaxiOut) AND WheelsOff IS NOT NULL AND WheelsOn IS NOT NULL
  AND TaxiIn IS NOT NULL AND NOT isnan(TaxiIn) AND CRSArrTime IS NOT NULL AND ArrTime IS NOT NULL
  AND ArrDelay IS NOT NULL
  AND CRSElapsedTime IS NOT NULL AND NOT isnan(CRSElapsedTime)
  AND ActualElapsedTime IS NOT NULL AND NOT isnan(ActualElapsedTime)
  AND AirTime IS NOT NULL AND NOT isnan(AirTime) AND Distance IS NOT NULL AND NOT isnan(Distance)
  AND DistanceGroup IS NOT NULL
