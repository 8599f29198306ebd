"""Relational building blocks: dedupe, lookups, unions, rankings, percentiles, checks."""
