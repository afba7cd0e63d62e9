"""Sources and sinks: the message topic, change feeds, lookups and tables."""
