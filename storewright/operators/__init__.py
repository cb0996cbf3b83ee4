"""Reusable DataFrame operators: type-2 history merge, quality flags."""
