"""Readers and writers: raw text line tables, TSV files and config tables."""
