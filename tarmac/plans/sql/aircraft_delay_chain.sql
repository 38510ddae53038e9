WITH flown AS (
  SELECT * REPLACE (CASE WHEN NOT isnan(ArrDelay) THEN ArrDelay END AS ArrDelay)
  FROM current_legs
  WHERE DepDelay IS NOT NULL AND NOT isnan(DepDelay) AND trim(Tail_Number) <> ''
),
inherited AS (
  SELECT flight_id, Tail_Number, FlightDate, CRSDepTime,
         row_number() OVER aircraft_day AS leg_no,
         lag(flight_id) OVER aircraft_day AS prev_flight_id,
         CASE WHEN lag(ArrDelay) OVER aircraft_day IS NULL THEN 0.0
              ELSE greatest(least(lag(ArrDelay) OVER aircraft_day, DepDelay), 0.0) END AS inherited_delay
  FROM flown
  WINDOW aircraft_day AS (PARTITION BY Tail_Number, FlightDate ORDER BY CRSDepTime, flight_id)
)
SELECT flight_id, Tail_Number, FlightDate, leg_no::INT AS leg_no, prev_flight_id, inherited_delay::DOUBLE AS inherited_delay,
       last_value(CASE WHEN inherited_delay = 0 THEN flight_id END IGNORE NULLS) OVER (
         PARTITION BY Tail_Number, FlightDate ORDER BY CRSDepTime, flight_id) AS root_flight_id
FROM inherited
