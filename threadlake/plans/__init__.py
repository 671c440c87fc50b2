"""Batch jobs and reports, with one package per domain.

Each package implements its logic as DataFrame transformations. Its ``queries`` module runs them
on a directory of tables via ``query(spark, data_dir)`` entry points. Its ``sql`` directory holds
reference queries for the tests, covering the results that plain SQL can express.
"""
