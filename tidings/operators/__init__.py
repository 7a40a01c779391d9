"""Reusable DataFrame operators: ranking, many-keyword matching, sketches and repeat tagging."""
