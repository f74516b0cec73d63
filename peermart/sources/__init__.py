"""Readers and writers: input tables, landed files, the mart, sheets and databases."""
