"""Predefined queries over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

:mod:`roomclime.sources.tables` lists the tables. Queries only pass them to the operators, whose
docstrings define the exact semantics. Intermediate tables are written to a new directory under
``spark.checkpoint.dir``. The ``sql`` directory holds equivalent SQL queries used by the tests.
"""
