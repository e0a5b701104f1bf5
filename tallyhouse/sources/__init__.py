"""Readers and writers: warehouse tables, landing files, reject sinks, JDBC."""
