"""Predefined queries over a directory of source tables, each a function of ``(spark, data_dir)``.

Each module has a ``<module>_sql`` counterpart with equivalent DuckDB SQL, used as a reference in tests.
"""
