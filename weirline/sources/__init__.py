"""Readers for tables, text files and Kafka topics, and schema-based parsers for raw input."""
