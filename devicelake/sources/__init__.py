"""Sources and sinks: the datapoint collection, JSON-lines archives, raw dumps, catalog tables."""
