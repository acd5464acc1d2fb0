"""Readers for delivered N-Triples lines and writers for layout tables."""
