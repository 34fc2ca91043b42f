"""Readers and writers: input tables, the catalog, text lists, dump files and document stores."""
