"""Analyze the wiki's edit feed and compare it with the crawled data."""
