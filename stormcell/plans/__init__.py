"""Predefined queries over a data directory. Each is a function of ``(spark, data_dir)`` that returns a DataFrame.

They bind the library's operators, jobs and streams to the directory's tables and to the dates in ``scenario``.
Jobs and streams write to a scratch directory here; use the CLI or call them directly to persist their
output. Queries that can be expressed in SQL have a reference ``.sql`` file of the same name in their package.
"""
