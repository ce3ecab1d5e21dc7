"""Readers and writers: landing extracts, CSV, lookups, snapshots, audit store, mart."""
