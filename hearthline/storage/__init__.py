"""Atomically published outputs, and two table types that are updated atomically."""
