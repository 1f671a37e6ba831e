"""Batch jobs that read warehouse tables, apply accounting rules, and write and log the results."""
