"""Record linkage jobs that identify records belonging to the same person."""
