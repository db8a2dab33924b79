"""DuckDB reference queries for the corpus reports that have a single exact result."""

_SPLIT_WORDS = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_ASCII = (
    "translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_STRIPPED_LINE = "trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"

WORDS_WITHOUT_REPEATED_SPANS = f"""
WITH split AS (
    SELECT doc_id, {_SPLIT_WORDS.format(text="text")} AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM split
), windows AS (
    SELECT doc_id, place,
        md5(string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING))
            AS content
    FROM placed QUALIFY place + 49 <= n_words
), repeats AS (
    SELECT doc_id, place, true AS repeated FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY content)
), marked AS (
    SELECT doc_id, place, word,
        count(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) > 0 AS removed
    FROM placed LEFT JOIN repeats USING (doc_id, place)
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""

SHINGLE_COMPONENTS = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, {_SPLIT_WORDS.format(text=_LOWER_ASCII.format(text="text"))} AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[place:place + 3], ' ') FOR place IN range(1, greatest(len(words) - 2, 2))])
            AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n >= 85 * (x.n_shingles + y.n_shingles - n)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

TEXTS_WITHOUT_REPEATED_LINES = f"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), keyed AS (
    SELECT *, {_LOWER_ASCII.format(text=_STRIPPED_LINE)} AS key
    FROM (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split)
), marked AS (
    SELECT *,
        length(key) >= 20 AND count(DISTINCT doc_id) OVER alike >= 3 AND doc_id < max(doc_id) OVER alike AS dropped
    FROM keyed WINDOW alike AS (PARTITION BY key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""

SOURCE_TARGETS = f"""
WITH sized AS (
    SELECT doc_id, source, len({_SPLIT_WORDS.format(text="text")}) AS size FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM sized GROUP BY source
), levels AS (
    SELECT (sum(source_size) OVER () - 3 * (sum(source_size) OVER scarcer - source_size))
        / (sum(weight) OVER () - sum(weight) OVER scarcer + weight) AS level
    FROM sources WINDOW scarcer AS (ORDER BY source_size / weight ROWS UNBOUNDED PRECEDING)
)
SELECT doc_id, size, source_size, least(weight * (SELECT max(level) FROM levels), 3 * source_size) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""

CONVERSATION_DIGESTS = """
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), joined AS (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS LAST, role, text) AS everything,
        string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn NULLS LAST, role, text) AS answers
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(everything) AS turns_sha256, length(answers) AS loss_chars,
    sha256(answers) AS loss_sha256
FROM joined
"""
