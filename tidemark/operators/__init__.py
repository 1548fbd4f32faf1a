"""Reusable DataFrame operators that hold up under skewed keys."""
