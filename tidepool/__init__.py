"""tidepool: time-limited dedupe, subscription fan-out and per-customer delivery of
impression events on Spark, for stored tables and live streams alike."""

__version__ = "0.1.0"
