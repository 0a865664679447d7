"""Sources and sinks: declared schemas, landed files, the lake table, the zone
seed, the live trip topic, and table writers."""
