"""Runnable jobs: read the store tables of a folder, apply operators, write outputs."""
