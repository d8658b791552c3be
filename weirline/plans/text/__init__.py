"""Text processing jobs."""
