"""Declared schemas, table and text readers, and output writers."""
