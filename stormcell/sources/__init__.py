"""Sources and sinks: raw files, the outage CSV directory, message topics, and file-based or database tables."""
