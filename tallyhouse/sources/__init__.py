"""Readers and writers for raw tables, delimited files and warehouse tables."""
