"""Brute-force (all-pairs) DuckDB SQL reference queries for :mod:`gridcast.llm.queries`."""

NEAR_DUPLICATES = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 4, 1) + 1),
        lambda place: array_to_string(words[place:place + 4], ' '))) AS shingle
    FROM worded WHERE len(words) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
reachable AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reachable.doc_id, links.other
    FROM reachable JOIN links ON reachable.other = links.doc_id)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(other) AS component_id
FROM reachable LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
GROUP BY doc_id
"""

ARCHIVE_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
        nullif(max(page_id) OVER (PARTITION BY payload), page_id) AS refers_to
    FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(list_transform(range(32), lambda place:
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || substr(bits, 5 * place + 1, 5))::INT]), '')
        AS payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM payloads
"""

FILTER_INTERACTIONS = r"""
WITH worded AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
judged AS (
    SELECT doc_id, part, concat(
        CASE WHEN len(words) < 200 THEN 'A' END,
        CASE WHEN 100 * len(list_distinct(words)) < 50 * len(words) THEN 'B' END,
        CASE WHEN 100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body) THEN 'C' END,
        CASE WHEN regexp_matches(body, '[#$%&*|]') THEN 'D' END,
        CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY body) THEN 'E' END) AS failed
    FROM worded),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
steps AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order, unnest([1, 2, 3, 4, 5]) AS step
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5),
fates AS (
    SELECT *, filter_order[step] AS letter, contains(failed, letter) AS fails,
        regexp_matches(failed, '[_' || left(filter_order, step - 1) || ']') AS gone
    FROM judged LEFT JOIN labels USING (doc_id), steps),
counted AS (
    SELECT part, filter_order, step, letter,
        count(*) FILTER (NOT gone AND NOT fails) AS kept,
        count(*) FILTER (fails AND NOT gone) AS removed,
        count(*) FILTER (fails AND gone) AS redundant,
        count(*) FILTER (failed = letter) AS unique_fails,
        count(*) FILTER (fails AND NOT gone AND quality = 1) AS good_lost,
        count(*) FILTER (fails AND NOT gone AND toxic = 1) AS toxic_lost
    FROM fates GROUP BY part, filter_order, step, letter)
SELECT * EXCLUDE (letter), sum(removed) OVER (PARTITION BY part, letter)::BIGINT AS shapley
FROM counted
"""

SOURCE_DIVERGENCE = r"""
WITH texts AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
    FROM documents),
seen AS (
    SELECT doc, lang, source,
        unnest(regexp_extract_all(body, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts),
kept AS (SELECT lang, term FROM seen GROUP BY lang, term HAVING count(DISTINCT doc) >= 10),
members AS (SELECT DISTINCT lang, source FROM texts),
counts AS (
    SELECT lang, source, term, count(doc)::HUGEINT AS n
    FROM members JOIN kept USING (lang) LEFT JOIN seen USING (lang, source, term)
    GROUP BY lang, source, term),
weights AS (
    SELECT lang, source, term, n,
        1 + 1000000000 * (n + 2) // sum(n + 2) OVER (PARTITION BY lang, source) AS p,
        1 + 1000000000 * (sum(n) OVER (PARTITION BY lang, term) + 2) // (
            sum(n) OVER (PARTITION BY lang) + 2 * count(*) OVER (PARTITION BY lang, source)) AS q
    FROM counts),
items AS (
    SELECT own.lang, own.source, 'pair' AS part, peer.source AS item,
        coalesce(sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)), 0) AS gap
    FROM members own JOIN members peer ON own.lang = peer.lang AND own.source <> peer.source
    LEFT JOIN weights a ON a.lang = own.lang AND a.source = own.source
    LEFT JOIN weights b ON b.lang = peer.lang AND b.source = peer.source AND b.term = a.term
    GROUP BY own.lang, own.source, peer.source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q)
    FROM weights WHERE n > 0 AND p > q)
SELECT lang, source, part, item, gap::BIGINT AS value,
    row_number() OVER (PARTITION BY lang, source, part ORDER BY gap DESC, item)::INT AS rank
FROM items QUALIFY part = 'pair' OR rank <= 10
"""
