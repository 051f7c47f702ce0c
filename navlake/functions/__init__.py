"""Reusable column expressions (text, ids, numbers, HTML cells)."""
