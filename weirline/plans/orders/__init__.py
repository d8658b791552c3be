"""Jobs that monitor orders, payments and logins. ``ts`` is in epoch seconds."""
