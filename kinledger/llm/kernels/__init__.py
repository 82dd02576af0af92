"""The NumPy steps that run inside tasks, each on a chunk of rows whose size the operator has bounded."""
