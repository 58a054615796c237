"""Read and write web archives (WARC 1.1, ISO 28500), including segmented and revisit records."""
