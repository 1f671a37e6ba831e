"""Predefined queries: each takes a SparkSession and a dataset directory and returns a DataFrame.

A plan applies library functions to the tables of a dataset. Plans that run a job do so in a
``SandboxWarehouse``, so the dataset is never modified. Default dates come from ``plans.defaults``.

Each module's companion ``<module>_sql`` holds the equivalent reference SQL for DuckDB. That SQL is
written for clarity rather than speed; the tests compare every plan against it.
"""
