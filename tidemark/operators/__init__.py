"""Relational operators: latest state, user joins, lookups, contracts, metrics."""
