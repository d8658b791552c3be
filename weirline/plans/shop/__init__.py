"""Jobs that process web shop events. The event timestamp ``ts`` is in epoch seconds."""
