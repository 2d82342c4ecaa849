"""Schema definitions for all input and output tables: columns, keys and relationships."""
