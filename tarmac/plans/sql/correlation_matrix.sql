WITH numeric AS (
  SELECT flight_id,
         CAST(Year AS DOUBLE) AS Year, CAST(Quarter AS DOUBLE) AS Quarter, CAST(Month AS DOUBLE) AS Month,
         CAST(DayOfWeek AS DOUBLE) AS DayOfWeek,
         CAST(Flight_Number_Operating_Airline AS DOUBLE) AS Flight_Number_Operating_Airline,
         CAST(CRSDepTime AS DOUBLE) AS CRSDepTime, CAST(DepTime AS DOUBLE) AS DepTime,
         CAST(DepDelay AS DOUBLE) AS DepDelay, TaxiOut, CAST(WheelsOff AS DOUBLE) AS WheelsOff, Distance,
         CAST(DistanceGroup AS DOUBLE) AS DistanceGroup, AirTime, CAST(CRSArrTime AS DOUBLE) AS CRSArrTime,
         CAST(ArrTime AS DOUBLE) AS ArrTime, CAST(ArrDelay AS DOUBLE) AS ArrDelay,
         CAST(WheelsOn AS DOUBLE) AS WheelsOn, TaxiIn, CRSElapsedTime, ActualElapsedTime
  FROM clean_flights
), long AS (
  UNPIVOT numeric ON Year, Quarter, Month, DayOfWeek, Flight_Number_Operating_Airline, CRSDepTime,
    DepTime, DepDelay, TaxiOut, WheelsOff, Distance, DistanceGroup, AirTime, CRSArrTime, ArrTime,
    ArrDelay, WheelsOn, TaxiIn, CRSElapsedTime, ActualElapsedTime
  INTO NAME col VALUE v
)
SELECT a.col AS col_a, b.col AS col_b,
       CASE WHEN a.col = b.col THEN 1.0
            WHEN var_samp(a.v) = 0 OR var_samp(b.v) = 0 THEN NULL
            ELSE covar_samp(a.v, b.v) / sqrt(var_samp(a.v) * var_samp(b.v)) END AS pearson
FROM long a JOIN long b ON a.flight_id = b.flight_id
GROUP BY a.col, b.col
