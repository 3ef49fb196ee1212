"""Sinks that save and load tables in the catalog, JDBC databases and directories."""
