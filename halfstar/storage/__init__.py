"""Fault-tolerant storage for output and intermediate tables."""
