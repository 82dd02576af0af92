"""Jobs that write export files."""
