"""Statistical models that help monitors prioritise facilities and records for review."""
