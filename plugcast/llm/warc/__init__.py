"""WARC web archives (ISO 28500): read response records, derive metadata and plain-text records, and write them."""
