"""Operators for preparing large text corpora: cleaning, matching, sharding and encoding."""
