"""Sources and sinks: validated source tables, output tables in the catalog."""
