"""Test suite for tallyhouse."""
