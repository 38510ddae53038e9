SELECT (SELECT count(*) FROM flight_records) AS raw_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM flight_records)) AS distinct_rows,
       (SELECT count(*) FROM clean_flights c
          JOIN (SELECT DISTINCT flight_id, Div5TotalGTime FROM flight_records) r USING (flight_id)
        WHERE r.Div5TotalGTime IS NOT NULL AND NOT isnan(r.Div5TotalGTime)) AS clean_rows
