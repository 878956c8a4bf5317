"""Scans and sinks: declared-schema tables, documents, pages, fetch log, feed."""
