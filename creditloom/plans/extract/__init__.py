"""The loan feature extract, with each of its lookups also available as a standalone job."""
