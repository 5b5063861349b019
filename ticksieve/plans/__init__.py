"""Predefined queries over a capture: functions of ``(spark, folder)`` that return a DataFrame.

Queries that need tables or a landing folder create new ones in the cluster's shared folder, so
they can run at any time without affecting production data. Most queries have a ``.sql`` file of
the same name with a naive DuckDB reference implementation; see ``cross_check``.
"""
