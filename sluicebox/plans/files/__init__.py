"""Pipelines for landed delimited files, task board exports and downstream CSV exports."""
