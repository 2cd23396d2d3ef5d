"""Predefined pipelines over a directory of datasets.

Every public function here takes ``(spark, data_dir)`` and returns a DataFrame.
Pipelines that write data use a fresh scratch folder. The ``*_sql`` modules
define the equivalent DuckDB SQL queries, and the tests compare the results.
"""
