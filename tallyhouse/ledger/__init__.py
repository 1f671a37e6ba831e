"""Accounting rules implemented as DataFrame transformations."""
