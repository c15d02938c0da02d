"""Warehouse dataset definitions, their dependencies, and the logic to build, refresh and validate them."""
