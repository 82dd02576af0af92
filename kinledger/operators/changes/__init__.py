"""Change data capture (CDC) for a replicated database: change log export to registered files, reloads and replicas.

DataFrames store an LSN as a numeric ``position`` that sorts in LSN order (see ``kinledger.functions.lsn``).
"""
