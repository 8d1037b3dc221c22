"""Shared column expressions and the business rules they read."""
