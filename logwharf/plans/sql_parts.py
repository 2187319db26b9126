"""DuckDB SQL fragments shared by the plans' reference queries.

They parse hex strings with regular expressions, so they share no logic with the Spark implementation.
"""

# Matches one hex-encoded UTF-8 character, the longest valid prefix of one, or any other single byte.
_UTF8_SEQUENCE_PATTERN = (
    "(?:C[2-9A-F]|D.)(?:[89AB].)?"
    "|(?:E0[AB].|ED[89].|E[1-9ABCEF][89AB].)(?:[89AB].)?"
    "|(?:F0[9AB].|F48.|F[123][89AB].)(?:[89AB].){0,2}"
    "|.."
)

ENVELOPE_METADATA_COLUMNS = (
    "topic, msg_partition, msg_offset, msg_timestamp, msg_timestamp_type"
)

PAGEVIEW_JSON_COLUMNS = "(record ->> 'viewtime')::BIGINT AS viewtime, record ->> 'userid' AS userid, record ->> 'pageid' AS pageid"

SCHEMA_ID_EXPR = """CASE WHEN hex(msg_value) LIKE '00________%'
    THEN ((('0x' || hex(msg_value)[3:10])::BIGINT + 2147483648) % 4294967296 - 2147483648)::INT END"""


def text(blob_expr: str) -> str:
    """Return SQL that decodes bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    sequences = f"regexp_extract_all(hex({blob_expr}), '{_UTF8_SEQUENCE_PATTERN}')"
    sanitized = f"array_to_string([coalesce(try(decode(unhex(unit))), chr(65533)) FOR unit IN {sequences}], '')"
    return f"coalesce(try(decode({blob_expr})), {sanitized})"


def crc32_sql(blob_expr: str) -> str:
    """Return SQL that computes the standard CRC-32 checksum bit by bit."""
    byte = f"('0x' || hex({blob_expr})[2 * (i // 8) + 1:2 * (i // 8) + 2])::BIGINT"
    bits = f"[({byte} >> (i % 8)) & 1 FOR i IN range(8 * octet_length({blob_expr}))]"
    reducer = "lambda crc, bit: xor(crc >> 1, (xor(crc, bit) & 1) * 3988292384)"
    return f"xor(list_reduce({bits}, {reducer}, 4294967295), 4294967295)"


def avro_long_sql(long_expr: str) -> str:
    """Return SQL that produces the Avro binary encoding of a long as a hex string."""
    zigzag = (
        f"if({long_expr} >= 0, 2 * {long_expr}::HUGEINT, -2 * {long_expr}::HUGEINT - 1)"
    )
    shifted_values = (
        f"[{zigzag} >> (7 * i) FOR i IN range(10) IF i = 0 OR {zigzag} >> (7 * i) > 0]"
    )
    return f"array_to_string([printf('%02X', (r % 128 + if(r > 127, 128, 0))::INT) FOR r IN {shifted_values}], '')"


def avro_string_sql(string_expr: str) -> str:
    """Return SQL that produces the Avro binary encoding of a string as a hex string."""
    return f"{avro_long_sql(f'strlen({string_expr})')} || hex(encode({string_expr}))"


def build_decode_ctes(log_table: str) -> str:
    """Build CTEs that decode the message values in ``log_table``, one field per recursive step.

    ``written`` contains each well-formed frame, and ``resolved`` resolves it against every schema version of its topic.
    ``decoded`` contains the log rows that resolve to their topic's latest version or are tombstones.
    ``plain`` is the equivalent for unframed pageviews, whose schema the recursive CTE identifies as 'plain'.
    """
    return f"""
WITH RECURSIVE
fields AS (
    SELECT DISTINCT schema_id::VARCHAR AS layout, n, field ->> 'name' AS name,
        coalesce(field ->> '$.type.type', field ->> '$.type[1]', field ->> 'type') AS kind,
        json_type(field, '$.type') = 'ARRAY' AS optional,
        if(json_exists(field, '$.default'), coalesce((field -> 'default')::VARCHAR, 'null'), NULL) AS fallback
    FROM schema_registry, unnest(json_extract(schema_json, '$.fields[*]')) WITH ORDINALITY AS listed(field, n)
    UNION ALL
    VALUES ('plain', 1, 'viewtime', 'long', false, NULL), ('plain', 2, 'userid', 'string', false, NULL),
        ('plain', 3, 'pageid', 'string', false, NULL)
),
bodies AS (
    SELECT msg_value, ({SCHEMA_ID_EXPR})::VARCHAR AS layout, hex(msg_value)[11:] AS rest FROM {log_table}
    UNION
    SELECT msg_value, 'plain', hex(msg_value) FROM {log_table}
),
walk AS (
    SELECT msg_value, layout, 0::BIGINT AS done, rest, []::VARCHAR[] AS names, []::VARCHAR[] AS members FROM bodies
    UNION ALL
    SELECT msg_value, layout, n, tail[used + 1:], names || [name], members || [
        CASE WHEN is_null THEN 'null'
            WHEN kind = 'boolean' THEN (tail[:2] = '01')::VARCHAR
            WHEN kind = 'string' THEN to_json({text("unhex(tail[len(digits) + 1:used])")})::VARCHAR
            ELSE number::VARCHAR END]
    FROM (
        SELECT *, optional AND rest[:2] = '00' AS is_null, if(optional, rest[3:], rest) AS tail,
            regexp_extract(tail[:20], '^(?:[89A-F].)*[0-7].') AS digits
        FROM walk JOIN fields USING (layout)
        WHERE n = done + 1 AND (NOT optional OR rest[:2] IN ('00', '02'))
    ), LATERAL (
        SELECT list_sum([(('0x' || digits[2 * i + 1:2 * i + 2])::INT % 128)::HUGEINT << (7 * i)
            FOR i IN range(len(digits) // 2)]) % (1::HUGEINT << 64) AS zigzag
    ), LATERAL (
        SELECT if(zigzag % 2 = 0, zigzag // 2, -(zigzag + 1) // 2) AS number,
            try_cast(CASE WHEN is_null THEN 0 WHEN kind = 'boolean' THEN 2
                WHEN kind = 'string' THEN if(number >= 0, len(digits) + 2 * number, NULL)
                ELSE nullif(len(digits), 0) END AS INT) AS used
    )
    WHERE used <= len(tail)
),
whole AS (
    SELECT msg_value, layout, names, members,
        '{{' || array_to_string([to_json(name) || ':' || members[i] FOR name, i IN names], ',') || '}}' AS written_json
    FROM walk JOIN (SELECT layout, max(n) AS done FROM fields GROUP BY ALL) USING (layout, done)
    WHERE rest = ''
),
written AS (SELECT *, try_cast(layout AS INT) AS schema_id FROM whole WHERE layout != 'plain'),
readers AS (
    SELECT subject[:-7] AS topic, schema_version, schema_id AS reader_id,
        schema_version = max(schema_version) OVER (PARTITION BY subject) AS is_latest
    FROM schema_registry WHERE subject LIKE '%-value'
),
resolved AS (
    SELECT msg_value, schema_id, topic, schema_version, reader_id, is_latest,
        bool_and(member IS NOT NULL) AS resolves, bool_or(place IS NULL) AS defaulted,
        count(place) < any_value(len(names)) AS lossy,
        '{{' || string_agg(to_json(name) || ':' || nullif(member, 'null'), ',' ORDER BY n) || '}}' AS record
    FROM (
        SELECT written.*, readers.*, fields.name, fields.n, source.n AS place,
            CASE WHEN place IS NULL THEN fields.fallback
                WHEN members[place] = 'null' THEN if(fields.optional, 'null', NULL)
                WHEN fields.kind IN (source.kind, if(source.kind = 'int', 'long', '')) THEN members[place]
            END AS member
        FROM written JOIN (SELECT DISTINCT topic, msg_value FROM {log_table}) USING (msg_value)
        JOIN readers USING (topic) JOIN fields ON fields.layout = reader_id::VARCHAR
        LEFT JOIN fields AS source ON source.layout = written.layout AND source.name = fields.name
    ) GROUP BY ALL
),
decoded AS (
    SELECT {log_table}.*, schema_id, reader_id, record, {PAGEVIEW_JSON_COLUMNS}, record ->> 'referrer' AS referrer,
        (record ->> 'dwell_ms')::BIGINT AS dwell_ms, record ->> 'device' AS device
    FROM {log_table} LEFT JOIN (FROM resolved WHERE is_latest AND resolves) USING (topic, msg_value)
    WHERE msg_value IS NULL OR record IS NOT NULL
),
views AS (FROM decoded WHERE topic = 'pageviews' AND record IS NOT NULL),
plain AS (
    SELECT *, {PAGEVIEW_JSON_COLUMNS}
    FROM {log_table} LEFT JOIN (SELECT msg_value, written_json AS record FROM whole WHERE layout = 'plain') USING (msg_value)
    WHERE msg_value IS NULL OR record IS NOT NULL
)"""


FRAMED_LOG_CTE = build_decode_ctes("framed_log")
PLAIN_LOG_CTE = build_decode_ctes("plain_log")

LANDED_COLUMNS = (
    f"{text('msg_key')} AS msg_key, record AS msg_value, {ENVELOPE_METADATA_COLUMNS}"
)

PAST_SAVED_OFFSET_PREDICATE = """NOT EXISTS (
    FROM saved_offsets AS saved
    WHERE consumer_group = 'ingest-pageviews' AND saved.topic = log.topic
        AND saved.msg_partition = log.msg_partition AND log.msg_offset < saved.next_offset
)"""

LATEST_PROFILE_RECORDS = """(
    FROM keyed_log WHERE topic = 'pageviews-compacted' AND msg_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY msg_key ORDER BY msg_timestamp DESC, msg_partition DESC, msg_offset DESC
    ) = 1
)"""
