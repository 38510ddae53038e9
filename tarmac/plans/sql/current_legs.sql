-- One report per leg: a later report before a first one, then the highest id.
SELECT DISTINCT ON (FlightDate, DOT_ID_Operating_Airline, Flight_Number_Operating_Airline, OriginAirportID, DestAirportID, CRSDepTime) *
FROM flight_records
ORDER BY FlightDate, DOT_ID_Operating_Airline, Flight_Number_Operating_Airline, OriginAirportID, DestAirportID, CRSDepTime,
         coalesce(Duplicate = 'Y', false) DESC, flight_id DESC
