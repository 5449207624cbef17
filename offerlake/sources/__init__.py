"""Readers and writers: raw tables, dump records, pages, link lists, versioned offer tables."""
