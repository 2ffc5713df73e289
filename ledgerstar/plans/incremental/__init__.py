"""Incrementally update stored tables from the weekly extracts."""
