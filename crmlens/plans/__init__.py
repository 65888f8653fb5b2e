"""Runnable jobs: each reads a data set folder and returns (or writes) a report."""
