"""Reusable table operators: keys, upserts, OLAP, normal forms, checks, layout."""
