SELECT * FROM $tumbling_max_by
