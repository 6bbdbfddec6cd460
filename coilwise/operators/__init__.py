"""Reusable DataFrame operators: ordering, reshaping, joins and checks."""
