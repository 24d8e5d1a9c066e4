"""Schemas, readers and writers for input tables, reports and intermediate results."""
