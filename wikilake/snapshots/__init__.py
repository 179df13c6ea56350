"""Analysis of published snapshots: diffs, page histories, sizes and overlap."""
