"""Reusable DataFrame operators: CDC cleaning, calendar, checks, upserts."""
