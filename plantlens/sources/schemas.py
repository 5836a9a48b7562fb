"""Declared schemas of the project tables.

Reading with a declared schema makes types independent of what a writer happened to
infer (the declared schema always wins) and lets Spark skip schema discovery on large
folders.
"""

from __future__ import annotations

from pyspark.sql import types as T

SENSOR_READINGS = T.StructType([
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("temperature_celsius", T.DoubleType()),
    T.StructField("humidity_percent", T.DoubleType()),
    T.StructField("pressure_hpa", T.DoubleType()),
    T.StructField("air_quality_aqi", T.DoubleType()),
    T.StructField("status", T.StringType()),
])

SENSOR_MESSAGES = T.StructType([
    T.StructField("msg_key", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
])

TEMP_READINGS = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("sensor_id", T.LongType()),
    T.StructField("temperature", T.DecimalType(5, 2)),
    T.StructField("recorded_at", T.TimestampNTZType()),
])

STATIONS = T.StructType([
    T.StructField("sensor_id", T.LongType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("sensor_type", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("installed_on", T.DateType()),
])

SITES = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("site_name", T.StringType()),
    T.StructField("coordinates", T.StringType()),
])

WEATHER_DAILY = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("location", T.StringType()),
    T.StructField("condition", T.StringType()),
    T.StructField("avg_temp", T.DecimalType(5, 2)),
])

MAINTENANCE_JOBS = T.StructType([
    T.StructField("job_id", T.LongType()),
    T.StructField("sensor_id", T.LongType()),
    T.StructField("job_date", T.DateType()),
    T.StructField("description", T.StringType()),
])

APP_USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("age", T.LongType()),
    T.StructField("signup_date", T.StringType()),
])

ACTIVITY_LOG = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("activity", T.StringType()),
    T.StructField("logged_at", T.TimestampNTZType()),
])

DEVICES = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("device_name", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("last_seen", T.TimestampType()),
])

DOC_PAYLOAD = T.StructType([
    T.StructField("temperature", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()),
    T.StructField("heat_index", T.DoubleType()),
    T.StructField("motion_detected", T.BooleanType()),
    T.StructField("motion_intensity", T.IntegerType()),
    T.StructField("light_intensity", T.IntegerType()),
    T.StructField("uv_index", T.DoubleType()),
    T.StructField("soil_moisture", T.DoubleType()),
    T.StructField("co2_ppm", T.IntegerType()),
])

DEVICE_DOCS = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("sensor_type", T.StringType()),
    T.StructField("data", DOC_PAYLOAD),
    T.StructField("location", T.StringType()),
    T.StructField("battery_level", T.IntegerType()),
    T.StructField("signal_strength", T.IntegerType()),
])

DEVICE_ALERTS = T.StructType([
    T.StructField("alert_id", T.StringType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("alert_type", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("acknowledged", T.BooleanType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("acknowledged_at", T.TimestampType()),
])

# Payload of one reading message on the stream (JSON text in ``sensor_messages.payload``).
READING_MESSAGE = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()),
    T.StructField("pressure", T.DoubleType()),
    T.StructField("status", T.StringType()),
])

# Device documents as received, one JSON object per line.
DEVICE_DOCS_JSON = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Sensor specification files, each a JSON array of nested objects.
SENSOR_SPECS = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("content", T.StringType()),
])

TABLES = {
    "sensor_readings": SENSOR_READINGS,
    "sensor_messages": SENSOR_MESSAGES,
    "temp_readings": TEMP_READINGS,
    "stations": STATIONS,
    "sites": SITES,
    "weather_daily": WEATHER_DAILY,
    "maintenance_jobs": MAINTENANCE_JOBS,
    "app_users": APP_USERS,
    "activity_log": ACTIVITY_LOG,
    "devices": DEVICES,
    "device_docs": DEVICE_DOCS,
    "device_alerts": DEVICE_ALERTS,
    "device_docs_json": DEVICE_DOCS_JSON,
    "sensor_specs": SENSOR_SPECS,
}

MEASURES = ["temperature_celsius", "humidity_percent", "pressure_hpa", "air_quality_aqi"]
