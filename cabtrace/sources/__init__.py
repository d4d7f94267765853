"""Readers and writers: input tables, the ping store, message transports and scratch space."""
