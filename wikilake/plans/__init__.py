"""Schedulable jobs: crawl, archive, publish, import and restore."""
