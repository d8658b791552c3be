"""Output sinks: files, tables maintained by streaming jobs, and external systems."""
