"""Sources and sinks for all storage I/O."""
