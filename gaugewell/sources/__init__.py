"""Sources and sinks: topics, tables and their underlying storage."""
