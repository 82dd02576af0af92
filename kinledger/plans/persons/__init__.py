"""Jobs that load, validate, profile and model person records."""
