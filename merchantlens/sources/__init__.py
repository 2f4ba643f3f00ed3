"""Readers, the merchant CSV line parser and sinks."""
