"""Table readers with declared schemas, file sources and sinks, and snapshot publishing."""
