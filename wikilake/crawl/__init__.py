"""Parse raw API responses into listing entries and pages, and build crawl reports."""
