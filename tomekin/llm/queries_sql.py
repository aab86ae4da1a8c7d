"""DuckDB SQL reference implementations of three of the queries, written for clarity rather than performance."""

WARC_REVISITS = """
WITH digests AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS digest,
        row_number() OVER equal = 1 AS is_original, first(page_id) OVER equal AS original
    FROM pages WINDOW equal AS (PARTITION BY coalesce(html, '') ORDER BY page_id DESC NULLS LAST)
)
SELECT page_id, payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            1 + (('0x' || substr(digest, 1 + place // 8 * 10, 10))::BIGINT >> (35 - place % 8 * 5)) % 32
        ] FOR place IN range(32)
    ], '') AS payload_digest,
    if(is_original, 'response', 'revisit') AS record_type, if(is_original, NULL, original) AS refers_to
FROM digests"""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

BENCHMARK_DECONTAMINATION = f"""
WITH docs AS (SELECT row_number() OVER () AS serial, doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_WORDS} AS words FROM benchmark),
windows AS (
    SELECT item, unnest([words[first_word:first_word + 9] FOR first_word IN range(1, greatest(len(words) - 8, 2))]) AS w
    FROM items WHERE len(words) > 0
),
sized AS (SELECT *, unnest((SELECT list(DISTINCT len(w)) FROM windows)) AS size FROM docs),
stretches AS (
    SELECT serial, size, unnest(range(1, len(words) - size + 2)) AS first_word,
        unnest([words[place:place + size - 1] FOR place IN range(1, len(words) - size + 2)]) AS w
    FROM sized
),
hits AS (
    SELECT serial, item, unnest(range(first_word, first_word + size)) AS word FROM stretches JOIN windows USING (w)
)
SELECT doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM docs LEFT JOIN hits USING (serial) GROUP BY serial, doc_id, n_words"""

SOURCE_DIVERGENCE = r"""
WITH docs AS (
    SELECT row_number() OVER () AS serial, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
terms AS (
    SELECT serial, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
),
sources AS (SELECT DISTINCT lang, source FROM docs),
kept AS (SELECT lang, term, count(*)::HUGEINT AS n FROM terms GROUP BY ALL HAVING count(DISTINCT serial) >= 3),
of_languages AS (SELECT lang, term, 1 + 1000000000 * (n + 1) // sum(n + 1) OVER (PARTITION BY lang) AS q FROM kept),
counts AS (
    SELECT lang, source, term, q, coalesce(n, 0)::HUGEINT AS n
    FROM sources JOIN of_languages USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM terms GROUP BY ALL) USING (lang, source, term)
),
shares AS (SELECT *, 1 + 1000000000 * (n + 1) // sum(n + 1) OVER (PARTITION BY lang, source) AS p FROM counts),
sums AS (
    SELECT lang, own.source, other.source AS item, sum((own.p - other.p) * (own.p - other.p) // other.p) AS value
    FROM shares own JOIN shares other USING (lang, term) GROUP BY ALL
),
findings AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM sources JOIN (SELECT lang, source AS item FROM sources) USING (lang) LEFT JOIN sums USING (lang, source, item)
    WHERE source <> item
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM findings QUALIFY part = 'pair' OR rank <= 200"""
