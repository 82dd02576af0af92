"""Jobs that rebuild the source tables, from the change log or from export files."""
