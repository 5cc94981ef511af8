"""The jobs. Each takes a session and the folder of the input tables, and returns a DataFrame.

A module ending in ``_sql`` states the results of its namesake once more, as plain DuckDB SQL
without any regard for scale. The tests compare the two.
"""
