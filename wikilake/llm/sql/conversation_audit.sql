-- What auditing the formatted conversations must give, computed without formatting them.
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), escaped AS (
    SELECT *,
        regexp_replace(role, '<(\\*(/?turn|body|image|audio|document)>)', '<\\\1', 'g') AS head,
        regexp_replace(text, '<(\\*(/?turn|body|image|audio|document)>)', '<\\\1', 'g') AS content,
        if(role = 'assistant', text, '') AS trained
    FROM turns
)
SELECT conv_id,
    count(*) AS n_turns,
    sha256(string_agg(role || chr(10) || text || chr(10), ''
        ORDER BY turn NULLS FIRST, role, sha256(content))) AS turns_sha256,
    sum(length(trained))::BIGINT AS loss_chars,
    sha256(string_agg(trained, '' ORDER BY turn NULLS FIRST, role, sha256(content))) AS loss_sha256,
    sum(length('<turn>' || head || '<body>' || content || '</turn>') + 1)::BIGINT AS formatted_chars,
    0::BIGINT AS n_attachments,
    0::BIGINT AS attachment_tokens
FROM escaped
GROUP BY conv_id
