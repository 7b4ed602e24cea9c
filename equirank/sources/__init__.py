"""Readers and writers. All reads use an explicit schema, and any path may be on shared storage."""
