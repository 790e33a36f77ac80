"""Relational operators the jobs compose: lookups, updates, numbering, layouts, conforming."""
