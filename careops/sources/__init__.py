"""Data I/O: raw feeds, staging, stored tables and shared scratch space."""
