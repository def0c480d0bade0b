"""Warehouse jobs and named analytical queries built from the operators."""
