SELECT flight_id, 'Enviado: ' || Origin || ' → ' || Dest || ' | ArrDelay: ' || CAST(ArrDelay AS VARCHAR) AS line
FROM (SELECT * FROM clean_flights ORDER BY flight_id LIMIT 1000)
