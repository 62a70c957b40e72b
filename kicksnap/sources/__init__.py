"""Sources and sinks: the landing table, the size chart, staged tables and day exports."""
