"""Readers, ingest jobs and stores."""
