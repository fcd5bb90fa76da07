"""Readers, writers and stores. Files are never deleted or overwritten; new versions are written alongside old ones."""
