SELECT flight_id, DepTime - CRSDepTime AS DepDelay, ArrTime - CRSArrTime AS ArrDelay
FROM (
  SELECT flight_id,
         CAST(floor(DepTime / 100) AS BIGINT) * 60 + DepTime % 100 AS DepTime,
         CAST(floor(CRSDepTime / 100) AS BIGINT) * 60 + CRSDepTime % 100 AS CRSDepTime,
         CAST(floor(ArrTime / 100) AS BIGINT) * 60 + ArrTime % 100 AS ArrTime,
         CAST(floor(CRSArrTime / 100) AS BIGINT) * 60 + CRSArrTime % 100 AS CRSArrTime
  FROM (SELECT DISTINCT flight_id, DepTime, CRSDepTime, ArrTime, CRSArrTime FROM flight_records)
)
