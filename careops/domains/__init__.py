"""Business logic, with one module per domain.

Each transformation takes DataFrames and returns a DataFrame. Date-dependent transformations also take ``as_of``.
"""
