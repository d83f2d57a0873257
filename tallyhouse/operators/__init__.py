"""Reusable DataFrame operators. They take column names as arguments and are independent of the invoice schema.

All are designed for skewed inputs, where a single key may account for a large share of the rows.
"""
