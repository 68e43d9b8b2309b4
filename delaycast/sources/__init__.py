"""Readers and writers for input tables, file formats, Avro messages and databases."""
