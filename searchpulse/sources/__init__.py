"""Typed readers for landed tables and the reshaping of landed responses."""
