"""Predefined queries: functions that take a session and a table directory and return a DataFrame.

They default to the June 2024 close; use keyword arguments to select another period or other rules.
Queries that write tables use a new warehouse in the session's shared directory, so they never
modify production data. Each ``*_sql`` module provides brute-force DuckDB SQL reference
implementations of the corresponding query module, which the tests compare results against.
"""
