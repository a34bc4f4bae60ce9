"""Readers and writers: lake folders, catalog tables, relational databases, documents and HTTP."""
