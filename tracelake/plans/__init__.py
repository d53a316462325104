"""Ready-made jobs. Each takes a session and a folder of input tables and returns a DataFrame.

Jobs that write use a new store in the shared folder and never change their input. The folder
``sql`` states most results once more in DuckDB's SQL, and the tests compare the two.
"""
