"""Connectors for source tables, drop folders, workbooks, delimited text and databases."""
