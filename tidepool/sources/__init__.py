"""Readers for the impression source, the subscription feed, the roster and saved
dedupe state, plus the sinks that write deliveries and text lines."""
