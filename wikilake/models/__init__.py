"""Models for recrawl prioritization, revert risk, category suggestions and topic clustering."""
