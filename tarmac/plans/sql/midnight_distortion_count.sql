SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE DepDelay <> ((DepDelay + 720) % 1440 + 1440) % 1440 - 720) AS n_dep_distorted,
       count(*) FILTER (WHERE ArrDelay <> ((ArrDelay + 720) % 1440 + 1440) % 1440 - 720) AS n_arr_distorted
FROM clean_flights
