"""Readers for feeds, collections and settings, and writers for tables."""
