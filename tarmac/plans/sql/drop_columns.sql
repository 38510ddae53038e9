SELECT flight_id, Year, Quarter, Month, DayOfWeek, Operated_or_Branded_Code_Share_Partners,
       Operating_Airline, Flight_Number_Operating_Airline, Origin, OriginCityName, OriginStateName,
       Dest, DestCityName, DestStateName, CRSDepTime, DepTime, DepDelay, TaxiOut, WheelsOff, WheelsOn,
       TaxiIn, CRSArrTime, ArrTime, ArrDelay, CRSElapsedTime, ActualElapsedTime, AirTime, Distance,
       DistanceGroup
FROM flight_records
