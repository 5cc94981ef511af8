"""Column expressions, all of which run in the JVM.

An argument is the name of a column, or any SQL expression in parentheses.
"""
