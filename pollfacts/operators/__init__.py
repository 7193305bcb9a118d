"""Reusable DataFrame operators: link fan-out, hot-key splitting and salting, running totals, and the as-of time line."""
