"""Readers for the landing tables and writers for the panel tables."""
