"""Readers of landed data and writers of the typed archive tables."""
