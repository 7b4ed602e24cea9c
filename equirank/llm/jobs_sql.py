"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

import string

_BASE32_DIGITS = string.ascii_uppercase + "234567"

ARCHIVE_ROUND_TRIP_SQL = f"""
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits
    FROM pages
), marked AS (
    SELECT *, nullif(min(page_id) OVER (PARTITION BY payload), page_id) AS refers_to FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([
           '{_BASE32_DIGITS}'[('0b' || substring(bits, place, 5))::INT + 1]
           FOR place IN range(1, 160, 5)
       ], '') AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM marked
"""

_WORDS_SQL = rf"""
regexp_extract_all(
    translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)
"""


def _build_ngrams_sql(table: str, key: str) -> str:
    """Build SQL for each word's position (`place`) and its n-gram of up to ten words (`phrase`)."""
    return f"""
    SELECT {key}, n_words, place,
           list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN 0 PRECEDING
                            AND 9 FOLLOWING) AS phrase
    FROM (
        SELECT {key}, row_no, len(words) AS n_words, unnest(words) AS word,
               generate_subscripts(words, 1) AS place
        FROM (SELECT {key}, row_number() OVER () AS row_no, {_WORDS_SQL} AS words FROM {table})
    )
    """


BENCHMARK_OVERLAP_SQL = f"""
WITH windows AS (
    SELECT DISTINCT item_id::VARCHAR AS item_id, phrase
    FROM ({_build_ngrams_sql("benchmark", "item_id")}) WHERE len(phrase) = least(n_words, 10)
), tried AS (
    SELECT doc_id, place, phrase[:length] AS phrase
    FROM ({_build_ngrams_sql("documents", "doc_id")})
    JOIN (SELECT DISTINCT len(phrase) AS length FROM windows) ON length <= len(phrase)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (
        SELECT doc_id, item_id, unnest(range(place, place + len(phrase))) AS word
        FROM tried JOIN windows USING (phrase)
    )
    GROUP BY doc_id
)
SELECT doc_id, len({_WORDS_SQL}) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
       coalesce(hits.n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM documents LEFT JOIN hits USING (doc_id)
"""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS levels FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT asking.vec_id AS query_id, offered.vec_id,
           list_inner_product(asking.levels, offered.levels)::BIGINT AS score
    FROM vectors asking JOIN vectors offered ON asking.vec_id <> offered.vec_id
    WHERE asking.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 20
"""
