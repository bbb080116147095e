"""Sources and sinks: input tables, CSV extracts, stored tables and views."""
