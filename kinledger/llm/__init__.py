"""Operators that prepare a text corpus for training language models, and the jobs that apply them.

Each operator takes a DataFrame and the names of its input columns. It reads no other columns, so extra
columns may have any name. Each row is one document; ids are not primary keys and may be null or duplicated.
"""
