"""Readers and writers for source tables, CSV, databases, stored tables and scratch space."""
