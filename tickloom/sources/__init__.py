"""Readers and writers for input files, catalog tables, databases, CSV series and run directories."""
