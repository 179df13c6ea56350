WITH stamped AS (
    SELECT *,
        strftime(try_strptime(retrieved_at, '%Y-%m-%dT%H:%M:%SZ'), '%Y-%m-%dT%H:%M:%SZ')
            IS NOT DISTINCT FROM retrieved_at AS retrieved_ok,
        strftime(try_strptime(rev_timestamp, '%Y-%m-%dT%H:%M:%SZ'), '%Y-%m-%dT%H:%M:%SZ')
            IS NOT DISTINCT FROM rev_timestamp AS revised_ok
    FROM archive_pages LEFT JOIN wiki_namespaces USING (namespace)
), checked AS (
    SELECT page_id, unnest([
        CASE WHEN coalesce(rev_id, 0) = 0 OR coalesce(rev_sha1, '') = '' THEN 'no_metadata' END,
        CASE WHEN rev_sha1 <> '' AND lower(rev_sha1) <> sha1(text) THEN 'sha1' END,
        CASE WHEN rev_size <> strlen(text) THEN 'size' END,
        CASE WHEN NOT retrieved_ok OR (rev_timestamp <> '' AND NOT revised_ok) THEN 'bad_stamp' END,
        CASE WHEN retrieved_ok AND revised_ok AND rev_timestamp > retrieved_at
            THEN 'future_revision' END,
        CASE WHEN prefix IS NULL THEN 'unknown_namespace' END,
        CASE WHEN (prefix <> '' AND NOT starts_with(title, prefix || ':'))
            OR (prefix = '' AND EXISTS (
                SELECT 1 FROM wiki_namespaces n
                WHERE n.prefix <> '' AND starts_with(title, n.prefix || ':')
            )) THEN 'wrong_namespace' END
    ]) AS problem, title
    FROM stamped
)
SELECT * FROM checked WHERE problem IS NOT NULL
