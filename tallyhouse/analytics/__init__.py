"""Data quality checks, reports and models for the ledger, implemented as DataFrame functions."""
