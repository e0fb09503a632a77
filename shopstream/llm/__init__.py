"""Operators for preparing large text corpora: scoring, encoding, scanning, near-duplicate
removal, vector search and decontamination.  Each works on any DataFrame that has an id and
a text column; ``queries`` applies them to a folder of tables."""
