"""Readers for the shop's inputs, in batch and as streams, always with declared schemas."""
