"""Sources and sinks: landed snapshot files and the stored layer tables."""
