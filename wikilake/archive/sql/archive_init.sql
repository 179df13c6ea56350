SELECT * FROM archive_pages
