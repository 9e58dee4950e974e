"""Readers and writers: text folders, the JSON archive, station lists, tables and databases."""
