"""Incremental versions of the line reports over a stream of stored documents."""
