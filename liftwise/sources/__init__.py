"""Readers and writers of tables, extract files, snapshots and the object listing."""
