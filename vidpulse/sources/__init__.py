"""Readers, parsers and writers for stored tables, landed responses and reports."""
