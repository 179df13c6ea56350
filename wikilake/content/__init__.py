"""Analysis of archived wikitext: links, categories, templates, citations and full-text search."""
