"""Jobs that process user events."""
