"""Loads, exports and audits of raw API pages."""
