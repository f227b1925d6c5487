"""Fixed schemas of the two feeds, as delivered in CSV and as stored in tables."""

from pyspark.sql import types as T

# Header line of a readings CSV object and the typed columns it binds to, by position.
READINGS_CSV_HEADER = (
    "StationName,StationLocation,DateTime,RecordId,RoadSurfaceTemperature,AirTemperature"
)
READINGS_CSV_SCHEMA = T.StructType([
    T.StructField("StationName", T.StringType()),
    T.StructField("StationLocation", T.StringType()),
    T.StructField("DateTime", T.TimestampNTZType()),
    T.StructField("RecordId", T.IntegerType()),
    T.StructField("RoadSurfaceTemperature", T.DoubleType()),
    T.StructField("AirTemperature", T.DoubleType()),
])

# Header line of an incidents CSV object; the time stays text.
INCIDENTS_CSV_HEADER = "EventId,Date,Longitude,Latitude"
INCIDENTS_CSV_SCHEMA = T.StructType([
    T.StructField("EventId", T.StringType()),
    T.StructField("Date", T.StringType()),
    T.StructField("Longitude", T.DoubleType()),
    T.StructField("Latitude", T.DoubleType()),
])

# Stored tables.
STATION_READINGS_SCHEMA = T.StructType([
    T.StructField("station_name", T.StringType()),
    T.StructField("station_location", T.StringType()),
    T.StructField("date_time", T.TimestampNTZType()),
    T.StructField("record_id", T.LongType()),
    T.StructField("road_surface_temperature", T.DoubleType()),
    T.StructField("air_temperature", T.DoubleType()),
])
TRAFFIC_INCIDENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("event_date", T.StringType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
])
ROAD_STATIONS_SCHEMA = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("station_location", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("road_name", T.StringType()),
    T.StructField("elevation_ft", T.DoubleType()),
    T.StructField("installed_on", T.DateType()),
    T.StructField("retired_on", T.DateType()),
])
CSV_LINES_SCHEMA = T.StructType([
    T.StructField("object_name", T.StringType()),
    T.StructField("delivered_at", T.TimestampNTZType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])
