"""Readers for raw tables, API pages and delimited files."""
