"""Iterative graph algorithms implemented with joins and aggregations."""
