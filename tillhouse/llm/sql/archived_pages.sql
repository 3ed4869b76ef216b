SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    array_to_string(
        list_transform(
            range(32),
            lambda place: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
                1 + (('0x' || substr(digest, 1 + place // 4 * 5, 5))::BIGINT >> (15 - place % 4 * 5) & 31)
            ]
        ),
        ''
    ) AS payload_digest,
    if(page_id = first_id, 'response', 'revisit') AS record_type,
    nullif(first_id, page_id) AS refers_to
FROM (
    SELECT page_id, payload, sha1(payload) AS digest, min(page_id) OVER (PARTITION BY payload) AS first_id
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
