"""Readers for raw tables and files, and writers for stored tables."""
