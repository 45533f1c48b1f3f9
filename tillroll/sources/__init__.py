"""Data sources and storage: input tables, landing folders, stored tables and scratch space."""
