"""Readers, decoders and writers for topics, tables and files."""
