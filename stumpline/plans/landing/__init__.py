"""Parse and validate the manually created CSV files in the landing directory.

Each job takes a DataFrame with one row per file and the file's full text in ``content``.
"""
