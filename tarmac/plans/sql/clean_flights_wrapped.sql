-- The clean flight table with both delays folded into -720..719, so that
-- midnight crossings give the true delay.
SELECT * REPLACE (
  ((DepDelay + 720) % 1440 + 1440) % 1440 - 720 AS DepDelay,
  ((ArrDelay + 720) % 1440 + 1440) % 1440 - 720 AS ArrDelay)
FROM clean_flights
