"""Named queries over a folder of raw tables.

Every query is a function that takes `(spark, folder)` and returns a DataFrame; `Dataset` describes the folder.
Each module has a companion `_sql` module with equivalent DuckDB SQL queries, used to verify the results
independently.
"""
