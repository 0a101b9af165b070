"""Table readers with declared schemas, file selection scans, and sinks."""
