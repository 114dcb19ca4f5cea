"""Preparation of training text: de-duplication, quality, packing, mixing, scoring, extraction."""
