"""Readers, parsers and writers that turn raw inputs into typed DataFrames."""
