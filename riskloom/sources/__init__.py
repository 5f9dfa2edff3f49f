"""Readers of the landed tables, keyed table writes and history exports."""
