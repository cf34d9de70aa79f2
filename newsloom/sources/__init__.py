"""Sources and sinks: declared-schema table scans, landed-file readers and writers."""
