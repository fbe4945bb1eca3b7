"""Readers that turn files, downloads and database tables into typed DataFrames."""
