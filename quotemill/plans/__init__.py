"""Ready-made queries: functions of a session and a folder of market tables.

A query that writes does so in a fresh scratch folder and returns what it reads back. Where plain
SQL can state a query's result, a ``*_SQL`` constant beside it does, in the DuckDB dialect with the
time zone set to UTC; the tests compare the two.
"""
