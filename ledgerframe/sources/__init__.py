"""Readers: the stored line collection, uploaded workbooks and decoded sheet rows."""
