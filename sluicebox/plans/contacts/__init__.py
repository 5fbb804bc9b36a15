"""Contacts: exports, custom fields, identity resolution and reports."""
