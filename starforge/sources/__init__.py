"""Readers: project tables, JSON trees, CSV files, label text, SAS extracts, JDBC."""
