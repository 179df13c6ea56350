"""Turn documents, web pages and conversations into training data for language models."""
