SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(
        [
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
                1 + (('0x' || substr(digest, 1 + 5 * (place // 4), 5))::INTEGER >> (15 - 5 * (place % 4))) % 32
            ] FOR place IN range(32)
        ],
        ''
    ) AS payload_digest,
    CASE WHEN page_id = original THEN 'response' ELSE 'revisit' END AS record_type,
    nullif(original, page_id) AS refers_to
FROM (
    SELECT page_id, coalesce(html, '') AS payload, sha1(coalesce(html, '')) AS digest,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
