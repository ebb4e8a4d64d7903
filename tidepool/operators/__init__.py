"""DataFrame-in, DataFrame-out operators: feed parsing and the subscription registry,
fan-out and routing, time-limited dedupe, and reports over their results."""
