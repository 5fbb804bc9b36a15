"""Weakly supervised toxicity scoring. See ``training`` for the entry point."""
