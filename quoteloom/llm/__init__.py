"""Operators that prepare text for language-model training: filtering, deduplication,
decontamination, mixing, formatting, counting and token files."""
