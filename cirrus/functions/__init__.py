"""Shared column expressions: JSON access, dates, text, numbers and arrays."""
