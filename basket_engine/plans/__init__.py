"""Queries: operators composed over a folder of input tables."""
