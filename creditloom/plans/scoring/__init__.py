"""Score applications, loans and logged requests with a stored model release."""
