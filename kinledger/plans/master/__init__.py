"""Jobs that publish master data for resolved persons."""
