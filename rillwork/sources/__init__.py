"""Readers that load topics, files and database tables as typed DataFrames."""
