-- CRC-32 is folded over the UTF-8 bytes, a bit at a time, with the reversed polynomial 0xEDB88320.
WITH byte_table AS (
    SELECT list(list_reduce(range(8), lambda crc, bit: xor(crc >> 1, (crc & 1) * 3988292384), byte) ORDER BY byte) AS entries
    FROM range(256) AS bytes(byte)
), records AS (
    SELECT doc_id, coalesce(strlen(text), 0) + 16 AS size,
           xor(list_reduce([('0x' || pair)::BIGINT FOR pair IN regexp_extract_all(hex(coalesce(text, '')), '..')],
                           lambda crc, byte: xor(crc >> 8, entries[(xor(crc, byte) & 255) + 1]), 4294967295::BIGINT),
               4294967295) AS text_crc32
    FROM documents, byte_table
), placed AS (
    SELECT *, sum(size) OVER (ORDER BY doc_id NULLS FIRST, text_crc32, size ROWS UNBOUNDED PRECEDING) AS end_byte
    FROM records
), cut AS (
    SELECT *, ((2 * end_byte - size) * 40 // (2 * sum(size) OVER ()))::INTEGER AS shard FROM placed
)
SELECT doc_id, size, text_crc32, 'bytes' AS law, shard,
       row_number() OVER (PARTITION BY shard ORDER BY end_byte) - 1 AS slot, NULL::INTEGER AS grown_shard
FROM cut
