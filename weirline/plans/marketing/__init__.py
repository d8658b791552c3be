"""Jobs that process app promotion events and ad clicks."""
