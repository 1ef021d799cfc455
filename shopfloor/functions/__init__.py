"""Reusable column expressions and join helpers."""
