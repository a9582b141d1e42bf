"""Schemas of the feed payload and of every table the pipeline reads or writes."""

from pyspark.sql import types as T

# Fields of one ping report, in the order the feed sends them. Every field is
# nullable; Lat and Lon are numbers, the rest text.
PAYLOAD = T.StructType(
    [
        T.StructField("Lines", T.StringType()),
        T.StructField("Lon", T.DoubleType()),
        T.StructField("VehicleNumber", T.StringType()),
        T.StructField("Time", T.StringType()),
        T.StructField("Lat", T.DoubleType()),
        T.StructField("Brigade", T.StringType()),
    ]
)

# Time format of the payload's Time field; it carries no zone.
SIGNAL_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Landed poll responses of the HTTP feed.
FEED_POLLS = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("polled_at", T.TimestampType()),
        T.StructField("vehicle_type", T.IntegerType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# Columns of a message topic record, as a Kafka source produces them.
TOPIC_RECORDS = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

BRONZE = T.StructType(
    [
        T.StructField("json_body", T.StringType()),
        T.StructField("event_timestamp", T.TimestampType()),
        T.StructField("ingestion_time", T.TimestampType()),
    ]
)

SILVER = T.StructType(
    [
        T.StructField("line_number", T.StringType()),
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("brigade", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("signal_timestamp", T.TimestampType()),
        T.StructField("ingestion_time", T.TimestampType()),
    ]
)

SILVER_COLUMNS = [f.name for f in SILVER.fields]

# Silver is unique on this key; null vehicles compare equal.
PING_KEY = ["vehicle_id", "signal_timestamp"]

# Stored silver is partitioned by the UTC date of the signal, so one-day reads
# skip every other day's files.
SILVER_DATE = "signal_date"

STORED_SILVER = T.StructType([*SILVER.fields, T.StructField(SILVER_DATE, T.DateType())])

LINE_HOUR_STATS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("hour_of_day", T.IntegerType()),
        T.StructField("line_number", T.StringType()),
        T.StructField("total_signals_count", T.LongType()),
        T.StructField("active_vehicles_count", T.LongType()),
    ]
)

# Live statistics as stored: vehicles are a sketch, so that new pings can be merged in.
LINE_HOUR_SKETCHES = T.StructType([*LINE_HOUR_STATS.fields[:4], T.StructField("vehicles", T.BinaryType())])

# Newest position of each vehicle, spread over buckets of vehicles.
FLEET_MAP = T.StructType([*SILVER.fields[:6], T.StructField("bucket", T.IntegerType())])

HEATMAP = T.StructType(
    [
        T.StructField("grid_lat", T.DoubleType()),
        T.StructField("grid_lon", T.DoubleType()),
        T.StructField("hour_of_day", T.IntegerType()),
        T.StructField("traffic_density", T.LongType()),
        T.StructField("distinct_lines_count", T.LongType()),
    ]
)

FORECAST_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("grid_lat", T.DoubleType()),
        T.StructField("grid_lon", T.DoubleType()),
        T.StructField("hour_of_day", T.IntegerType()),
    ]
)

RUN_LOG = T.StructType(
    [
        T.StructField("experiment", T.StringType()),
        T.StructField("run_name", T.StringType()),
        T.StructField("rmse", T.DoubleType()),
        T.StructField("r2", T.DoubleType()),
        T.StructField("best_num_trees", T.IntegerType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)
