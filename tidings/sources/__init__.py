"""Readers for the stored tables, with declared schemas."""
