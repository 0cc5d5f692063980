"""Warehouse business logic, implemented as DataFrame transformations."""
