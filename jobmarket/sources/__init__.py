"""Readers of landing data and writers of the layered tables."""
