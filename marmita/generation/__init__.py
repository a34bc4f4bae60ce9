"""Reproducible generation of related test tables at any scale."""
