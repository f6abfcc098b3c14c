"""Reporting tables about groups, users and memberships."""
