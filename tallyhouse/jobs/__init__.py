"""Job entry points that apply an input DataFrame to a warehouse.

Each job publishes its tables in a single commit and is idempotent, so it is safe to rerun after a
failure or with the same input.
"""
