"""Jobs that process web server access logs."""
