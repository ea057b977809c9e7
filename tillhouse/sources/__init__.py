"""Data sources and sinks: feeds, CSV deliveries, the data lake and scratch storage."""
