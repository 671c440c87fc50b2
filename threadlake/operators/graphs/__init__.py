"""Graph algorithms over an edge table with ``source`` and ``target`` columns.

Every step is a join and an aggregation. Adjacency lists are never collected, so a high-degree node
is spread across many tasks. State is materialized to the shared scratch directory between passes.
The full node state uses shuffle joins, since a broadcast would route it through the driver.
"""
