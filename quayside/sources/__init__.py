"""Readers and writers: input tables, landing files, stored tables and the dashboard database."""
