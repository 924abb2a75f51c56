"""Readers and writers for the panel, feeds, dimensions, runs and models."""
