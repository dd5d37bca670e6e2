"""Pre-detention events: arrests and detainers (requests for a local jail to hold a person)."""
