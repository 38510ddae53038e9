WITH legs AS (
  SELECT year(FlightDate)::INT AS year, month(FlightDate)::INT AS month, DOT_ID_Operating_Airline AS carrier_id, Cancelled, Diverted,
         CASE WHEN NOT isnan(ArrDelay) THEN ArrDelay END AS ArrDelay,
         CASE WHEN NOT isnan(CarrierDelay) THEN CarrierDelay END AS CarrierDelay,
         CASE WHEN NOT isnan(WeatherDelay) THEN WeatherDelay END AS WeatherDelay,
         CASE WHEN NOT isnan(NASDelay) THEN NASDelay END AS NASDelay,
         CASE WHEN NOT isnan(SecurityDelay) THEN SecurityDelay END AS SecurityDelay,
         CASE WHEN NOT isnan(LateAircraftDelay) THEN LateAircraftDelay END AS LateAircraftDelay
  FROM current_legs
)
SELECT CASE grouping(year, month, carrier_id)
         WHEN 0 THEN 'carrier_month' WHEN 1 THEN 'month' WHEN 6 THEN 'carrier' ELSE 'all' END AS level,
       year, month, carrier_id, count(*) AS n_flights,
       count(*) FILTER (Cancelled = 1) AS n_cancelled, count(*) FILTER (Diverted = 1) AS n_diverted,
       count(*) FILTER (ArrDelay > 15) AS n_late, avg(ArrDelay) AS mean_arr_delay,
       coalesce(sum(CarrierDelay), 0.0) AS carrier_minutes, coalesce(sum(WeatherDelay), 0.0) AS weather_minutes,
       coalesce(sum(NASDelay), 0.0) AS nas_minutes, coalesce(sum(SecurityDelay), 0.0) AS security_minutes,
       coalesce(sum(LateAircraftDelay), 0.0) AS late_aircraft_minutes
FROM legs
GROUP BY GROUPING SETS ((year, month, carrier_id), (year, month), (carrier_id), ())
HAVING count(*) > 0
