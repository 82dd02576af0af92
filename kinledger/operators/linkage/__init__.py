"""Probabilistic record linkage (Fellegi and Sunter, 1969): blocking, comparison, training, scoring and clustering.

Within this package, the record identifier column is ``id``, and the left and right columns of a pair have the
suffixes ``_l`` and ``_r``.
"""
