"""Readers and writers for listing tables, map layers and the speech corpus."""

from parcela.sources.tables import read_table, SCHEMAS
