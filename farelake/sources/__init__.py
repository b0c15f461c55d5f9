"""Readers and writers for input tables, the fare store, published outputs and scratch space."""
