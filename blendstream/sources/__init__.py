"""Sources and sinks: message topics, the catalog file, export files, consoles and tables."""
