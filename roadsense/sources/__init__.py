"""Readers and writers: the raw tables, CSV exchange, and saved graphs and models."""
