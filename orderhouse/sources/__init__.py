"""Sources and sinks: raw tables, raw CSV folders and the table store."""
