"""Readers and writers for tables, CSV imports and exports, and intermediate results."""
