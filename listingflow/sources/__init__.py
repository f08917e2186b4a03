"""Sources and sinks: CSV exports, the curated collection, message topics, the serving table."""
