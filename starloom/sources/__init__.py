"""Sources and sinks: files, catalog tables and JDBC databases."""
