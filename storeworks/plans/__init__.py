"""Runnable jobs over a data folder, one per query."""
