"""Generic DataFrame operators with no cricket-specific logic.

All operators assume the data may be skewed, with a single key holding a large share of the rows.
"""
