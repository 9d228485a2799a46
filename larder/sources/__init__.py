"""Readers and writers: dumps, archived records, CSV exports, manifests and updatable tables."""
