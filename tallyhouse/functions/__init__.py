"""Shared column expressions for money, dates, accounts and delimited text."""
