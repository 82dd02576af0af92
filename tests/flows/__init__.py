"""End-to-end scenarios for multi-step jobs. ``tests/test_flows.py`` runs them concurrently.

All rows, commands and addresses are synthetic, and some files are deliberately corrupted.
"""
