"""The star schema: conforming sources, deduplicating dimensions, and building and updating the order fact table."""
