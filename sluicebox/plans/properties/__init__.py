"""Jobs for deals that are fetched one property group at a time."""
