"""Sources and sinks: CSV deliveries, job board feeds, relational databases and exports."""
