"""Structured Streaming jobs.

Each job produces the same tables regardless of micro-batch boundaries, arrival order, stops or restarts.
State is persisted in tables rather than in a watermarked state store, because late rows must never be
dropped and duplicates must be detected no matter how late they arrive.
"""
