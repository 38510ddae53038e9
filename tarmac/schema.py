"""Column groups, declared schemas and fixed values shared by every job.

Everything here is data about the on-time flight records and the flight
messages; no Spark work happens at import time.
"""

from __future__ import annotations

# Raw on-time records, in the column order of a monthly download. The five
# diversion-stop blocks repeat the same eight fields, so they are generated.
_RAW_HEAD = (
    "flight_id BIGINT, Year INT, Quarter INT, Month INT, DayofMonth INT, DayOfWeek INT, "
    "FlightDate DATE, Marketing_Airline_Network STRING, "
    "Operated_or_Branded_Code_Share_Partners STRING, DOT_ID_Marketing_Airline INT, "
    "IATA_Code_Marketing_Airline STRING, Flight_Number_Marketing_Airline INT, "
    "Operating_Airline STRING, DOT_ID_Operating_Airline INT, IATA_Code_Operating_Airline STRING, "
    "Tail_Number STRING, Flight_Number_Operating_Airline INT, OriginAirportID INT, "
    "OriginAirportSeqID INT, OriginCityMarketID INT, Origin STRING, OriginCityName STRING, "
    "OriginState STRING, OriginStateFips INT, OriginStateName STRING, OriginWac INT, "
    "DestAirportID INT, DestAirportSeqID INT, DestCityMarketID INT, Dest STRING, "
    "DestCityName STRING, DestState STRING, DestStateFips INT, DestStateName STRING, DestWac INT, "
    "CRSDepTime INT, DepTime INT, DepDelay DOUBLE, DepDelayMinutes DOUBLE, DepDel15 DOUBLE, "
    "DepartureDelayGroups INT, DepTimeBlk STRING, TaxiOut DOUBLE, WheelsOff INT, WheelsOn INT, "
    "TaxiIn DOUBLE, CRSArrTime INT, ArrTime INT, ArrDelay DOUBLE, ArrDelayMinutes DOUBLE, "
    "ArrDel15 DOUBLE, ArrivalDelayGroups INT, ArrTimeBlk STRING, Cancelled DOUBLE, "
    "CancellationCode STRING, Diverted DOUBLE, CRSElapsedTime DOUBLE, ActualElapsedTime DOUBLE, "
    "AirTime DOUBLE, Flights DOUBLE, Distance DOUBLE, DistanceGroup INT, CarrierDelay DOUBLE, "
    "WeatherDelay DOUBLE, NASDelay DOUBLE, SecurityDelay DOUBLE, LateAircraftDelay DOUBLE, "
    "FirstDepTime INT, TotalAddGTime DOUBLE, LongestAddGTime DOUBLE, DivAirportLandings INT, "
    "DivReachedDest DOUBLE, DivActualElapsedTime DOUBLE, DivArrDelay DOUBLE, DivDistance DOUBLE"
)
_DIVERSION_FIELDS = (
    ("Airport", "STRING"), ("AirportID", "INT"), ("AirportSeqID", "INT"), ("WheelsOn", "INT"),
    ("TotalGTime", "DOUBLE"), ("LongestGTime", "DOUBLE"), ("WheelsOff", "INT"), ("TailNum", "STRING"),
)
_RAW_DIVERSIONS = ", ".join(
    f"Div{i}{name} {kind}" for i in range(1, 6) for name, kind in _DIVERSION_FIELDS
)
RAW_FLIGHT_DDL = f"{_RAW_HEAD}, {_RAW_DIVERSIONS}, Duplicate STRING"
RAW_FLIGHT_COLUMNS = tuple(part.split()[0] for part in RAW_FLIGHT_DDL.split(", "))

# Key of the raw records: rows sharing it are re-delivered copies.
FLIGHT_KEY = "flight_id"

# Reports that agree in these columns are about the same leg.
LEG_KEY = ("FlightDate", "DOT_ID_Operating_Airline", "Flight_Number_Operating_Airline", "OriginAirportID",
           "DestAirportID", "CRSDepTime")

# Delay minutes by cause, as reports name them.
DELAY_CAUSES = {"carrier_minutes": "CarrierDelay", "weather_minutes": "WeatherDelay", "nas_minutes": "NASDelay",
                "security_minutes": "SecurityDelay", "late_aircraft_minutes": "LateAircraftDelay"}

# Deny list of unused raw columns, in its established literal form: the names
# 'SecurityDelay' 'CancellationCode' lack a separating comma and fuse into one
# name (both recur at the end), and 'Div5TpartidaotalGTime' misspells
# Div5TotalGTime. deny_list() corrects the misspelling by default.
DENY_LIST_AS_WRITTEN = (
    "DepDelayMinutes", "DepDel15", "DepartureDelayGroups",
    "ArrDelayMinutes", "ArrDel15", "ArrivalDelayGroups",
    "DepTimeBlk", "ArrTimeBlk", "DestAirportID", "DestAirportSeqID",
    "DestCityMarketID", "OriginAirportID", "OriginAirportSeqID",
    "OriginCityMarketID", "Marketing_Airline_Network",
    "Flight_Number_Marketing_Airline",
    "FlightDate", "OriginWac", "DestWac", "Flights",
    "Duplicate", "OriginStateFips", "DestStateFips", "OriginState",
    "DestState",
    "DivAirportLandings", "DivReachedDest", "DivActualElapsedTime",
    "DivArrDelay", "DivDistance",
    "Div1Airport", "Div1AirportID", "Div1AirportSeqID", "Div1WheelsOn",
    "Div1TotalGTime", "Div1LongestGTime", "Div1WheelsOff", "Div1TailNum",
    "Div2Airport", "Div2AirportID", "Div2AirportSeqID", "Div2WheelsOn",
    "Div2TotalGTime", "Div2LongestGTime", "Div2WheelsOff", "Div2TailNum",
    "Div3Airport", "Div3AirportID", "Div3AirportSeqID", "Div3WheelsOn",
    "Div3TotalGTime", "Div3LongestGTime", "Div3WheelsOff", "Div3TailNum",
    "Div4Airport", "Div4AirportID", "Div4AirportSeqID", "Div4WheelsOn",
    "Div4TotalGTime", "Div4LongestGTime", "Div4WheelsOff", "Div4TailNum",
    "Div5Airport", "Div5AirportID", "Div5AirportSeqID", "Div5WheelsOn",
    "Div5TpartidaotalGTime", "Div5LongestGTime", "Div5WheelsOff", "Div5TailNum",
    "DOT_ID_Marketing_Airline", "DOT_ID_Operating_Airline", "DayofMonth",
    "IATA_Code_Marketing_Airline", "IATA_Code_Operating_Airline", "Tail_Number",
    "Cancelled", "Diverted",
    "CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelayCancellationCode",
    "Originally_Scheduled_Code_Share_Airline", "DOT_ID_Originally_Scheduled_Code_Share_Airline",
    "IATA_Code_Originally_Scheduled_Code_Share_Airline",
    "Flight_Num_Originally_Scheduled_Code_Share_Airline",
    "FirstDepTime", "TotalAddGTime", "LongestAddGTime", "_c119", "LateAircraftDelay",
    "CancellationCode", "SecurityDelay",
)


def deny_list(literal: bool = False) -> tuple[str, ...]:
    """The deny list; by default with Div5TotalGTime spelled correctly.

    ``literal=True`` keeps the misspelling, so the sparse Div5TotalGTime column
    survives narrowing and, being almost always null, removes nearly every row
    in the completeness filter.
    """
    if literal:
        return DENY_LIST_AS_WRITTEN
    return tuple("Div5TotalGTime" if c == "Div5TpartidaotalGTime" else c for c in DENY_LIST_AS_WRITTEN)


# HHMM clock columns converted to minutes after midnight, as (actual, scheduled)
# pairs whose difference replaces the delay column named first.
CLOCK_COLUMNS = ("DepTime", "CRSDepTime", "ArrTime", "CRSArrTime")
DELAY_PAIRS = (("DepDelay", "DepTime", "CRSDepTime"), ("ArrDelay", "ArrTime", "CRSArrTime"))

# Numeric columns of the clean table that enter the correlation matrix, in the
# order the analysis job reports them.
CORRELATION_COLUMNS = (
    "Year", "Quarter", "Month", "DayOfWeek", "Flight_Number_Operating_Airline",
    "CRSDepTime", "DepTime", "DepDelay", "TaxiOut", "WheelsOff", "Distance",
    "DistanceGroup", "AirTime", "CRSArrTime", "ArrTime", "ArrDelay", "WheelsOn",
    "TaxiIn", "CRSElapsedTime", "ActualElapsedTime",
)

# Code columns the analysis breaks late arrivals down by: code-share brand,
# operating carrier, origin and destination airport.
ANALYSIS_CATEGORIES = ("Operated_or_Branded_Code_Share_Partners", "Operating_Airline", "Origin", "Dest")

# Model inputs: numeric columns then category columns, in vector-slot order.
NUMERIC_FEATURES = ("Month", "DayOfWeek", "CRSDepTime", "Distance", "DepDelay", "hour")
CATEGORY_FEATURES = ("Operating_Airline", "Origin", "Dest")
LABEL = "delayed"

# Thresholds in minutes: analysis calls a flight late above 15, training above 25.
ANALYSIS_DELAY_MINUTES = 15
LABEL_DELAY_MINUTES = 25

# Weekday names for DayOfWeek 1..7, Monday first.
WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

# Fields a scoring message must carry: name, Spark type and the value used when
# the field is absent, null or empty.
MESSAGE_FIELDS = (
    ("Month", "int", 0),
    ("DayOfWeek", "int", 0),
    ("CRSDepTime", "int", 0),
    ("Distance", "double", 0.0),
    ("DepDelay", "int", 0),
    ("Operating_Airline", "string", ""),
    ("Origin", "string", ""),
    ("Dest", "string", ""),
)

# Flight fields exposed as text when a landed message is decoded.
DECODED_FIELDS = (
    "flight_id", "Year", "Quarter", "Month", "DayOfWeek", "Flight_Number_Operating_Airline",
    "Operating_Airline", "Origin", "Dest", "CRSDepTime", "DepTime", "DepDelay", "TaxiOut",
    "WheelsOff", "WheelsOn", "TaxiIn", "CRSArrTime", "ArrTime", "ArrDelay", "CRSElapsedTime",
    "ActualElapsedTime", "AirTime", "Distance", "DistanceGroup",
)

# Consumer texts: the label for a delayed and an on-time prediction (the first
# keeps its trailing space), the route-line template, and the producer's log line.
DELAYED_TEXT = "ATRASADO ✈ "
ON_TIME_TEXT = "A TEMPO ✅"
CONSUMER_LINE = "{origin} → {dest} | {carrier} | Previsão: {label}"
PRODUCER_LINE = "Enviado: {origin} → {dest} | ArrDelay: {arr_delay}"

# Topic the flight producer publishes to.
FLIGHT_TOPIC = "flights"
