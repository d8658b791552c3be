"""Jobs that process temperature readings. ``ts`` is the sensor's timestamp in epoch milliseconds.

Sensor IDs are case- and whitespace-sensitive, and readings are not deduplicated.
"""
