WITH flights AS (
  SELECT flight_id, Operating_Airline, Origin, Dest, CASE WHEN ArrDelay > 25 THEN 1 ELSE 0 END AS late, day
  FROM clean_flights JOIN (SELECT DISTINCT flight_id, FlightDate AS day FROM flight_records) USING (flight_id)
)
SELECT flight_id,
       count(*) OVER carrier AS carrier_n, avg(late) OVER carrier AS carrier_delayed,
       count(*) OVER origin AS origin_n, avg(late) OVER origin AS origin_delayed,
       count(*) OVER route AS route_n, avg(late) OVER route AS route_delayed
FROM flights
WINDOW carrier AS (PARTITION BY Operating_Airline ORDER BY day
                   RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING),
       origin AS (PARTITION BY Origin ORDER BY day
                  RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING),
       route AS (PARTITION BY Origin, Dest ORDER BY day
                 RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
