"""Declared schemas, scans of the view log, dimension builds and the report store."""
