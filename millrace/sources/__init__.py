"""Readers: files, SQL, JDBC, external tables, bulk loads and dataset registration."""
