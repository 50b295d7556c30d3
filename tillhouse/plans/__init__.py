"""Predefined queries with the signature ``query(spark, data_dir) -> DataFrame``.

Each runs an operator or a whole job over a directory of input tables, with the settings in
``tillhouse.plans.settings``. Jobs write to a new warehouse in the session's shared directory.
The ``*_sql`` modules provide independent DuckDB SQL reference implementations for the tests.
"""
