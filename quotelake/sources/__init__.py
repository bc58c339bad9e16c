"""Readers and writers: the raw zone, the quote service, the price table, scratch space."""
