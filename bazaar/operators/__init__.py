"""Operators built from DataFrame primitives: version selection, table writes, graphs."""
