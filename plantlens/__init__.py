"""plantlens: Spark-native analytics for IoT sensor estates.

The package turns raw plant telemetry, a station inventory, device documents and a
message stream into cleaned readings, rollups, data-quality reports, warehouse tables
and streaming alerts. Every operator takes and returns Spark DataFrames; nothing is
collected to the driver except one-row statistics and small fitted models.

Layout:
    sources/    declared schemas, table readers, file and JDBC sources and sinks, snapshots
    functions/  column expressions (rounding, text normalisation, calendar, sensor formulas)
    operators/  DataFrame -> DataFrame building blocks (cleaning, rollups, windows, quality...)
    plans/      named queries over the project tables, each a function of (spark, data_dir)
    streaming/  Structured Streaming jobs over the reading message log
"""

__version__ = "0.1.0"
