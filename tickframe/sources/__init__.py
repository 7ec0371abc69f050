"""Readers, decoders and writers for all file layouts and wire formats."""
