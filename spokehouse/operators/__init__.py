"""Generic ``DataFrame`` transformations with no domain-specific logic."""
