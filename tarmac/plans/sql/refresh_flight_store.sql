SELECT flight_id, FlightDate, DOT_ID_Operating_Airline, Flight_Number_Operating_Airline, OriginAirportID, DestAirportID,
       CRSDepTime, Tail_Number, DepTime, DepDelay, ArrTime, ArrDelay, Cancelled, Diverted, Duplicate
FROM current_legs
