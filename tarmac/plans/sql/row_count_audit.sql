SELECT (SELECT count(*) FROM flight_records) AS raw_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM flight_records)) AS distinct_rows,
       (SELECT count(*) FROM clean_flights) AS clean_rows
