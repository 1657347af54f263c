"""Readers and writers: input tables, landing-zone files, JDBC, JSON and HTTP sinks."""
