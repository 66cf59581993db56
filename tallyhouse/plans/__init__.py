"""Ready-made queries by subject area. Each is a function of a session and a data folder.

Thresholds, dates and names are keyword arguments. A query that stores tables takes a
``warehouse_dir``; without one it works in a new warehouse under the shared checkpoint folder.
Beside most queries lies a ``.sql`` file of the same name, which states the result in DuckDB's
dialect so that tests can compare the two.
"""
