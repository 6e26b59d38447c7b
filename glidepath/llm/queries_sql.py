"""DuckDB reference SQL for the corpus queries that have a simple definition."""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

_TOKENIZED_DOCUMENTS = f"""docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, {_WORDS} AS words FROM documents
), places AS (
    SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM docs
)"""

BENCHMARK_CONTAMINATION = f"""
WITH {_TOKENIZED_DOCUMENTS}, windows AS (
    SELECT item, words[first : first + 9] AS words
    FROM (SELECT item_id::VARCHAR AS item, {_WORDS} AS words FROM benchmark),
        unnest(generate_series(1, greatest(len(words) - 9, 1))) AS firsts(first)
    WHERE len(words) > 0
), ahead AS (
    SELECT doc, place, list(word) OVER onward AS next
    FROM places WINDOW onward AS (PARTITION BY doc ORDER BY place ROWS BETWEEN 0 PRECEDING AND 9 FOLLOWING)
), stretches AS (
    SELECT doc, place, next[:size] AS words FROM ahead, (SELECT DISTINCT len(words) AS size FROM windows)
), hits AS (
    SELECT doc, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item))) AS items
    FROM (SELECT doc, item, unnest(range(place, place + len(words))) AS place FROM stretches JOIN windows USING (words))
    GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.doc IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits ON docs.doc = hits.doc
"""

LICENSE_MENTIONS = f"""
WITH {_TOKENIZED_DOCUMENTS}, mentions AS (
    SELECT doc, place, CASE
        WHEN word IN ('mit', 'apache') AND lead(word) OVER onward = 'license' THEN word
        WHEN word = 'general' AND lead(word) OVER onward = 'public' AND lead(word, 2) OVER onward = 'license' THEN 'gpl'
    END AS label
    FROM places WINDOW onward AS (PARTITION BY doc ORDER BY place) QUALIFY label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(label) AS n_base, min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM docs LEFT JOIN mentions USING (doc) GROUP BY doc, doc_id, n_words
"""
