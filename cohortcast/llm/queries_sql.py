"""DuckDB reference queries for the parts of the corpus jobs that can be expressed in SQL."""

DEDUPLICATED_LINES = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents WHERE text != '')
), filled AS (
    SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY number) AS place
    FROM (SELECT doc_id, number, regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS content FROM lines)
    WHERE content != ''
), runs AS (
    SELECT doc_id, place, [content, lead(content) OVER (PARTITION BY doc_id ORDER BY place)] AS run
    FROM filled QUALIFY run[2] IS NOT NULL
), found AS (
    SELECT doc_id, unnest([place, place + 1]) AS place, true AS in_run
    FROM (FROM runs QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1)
    UNION ALL
    SELECT doc_id, place, false FROM filled
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1 AND (
        length(content) >= 30
        OR len(regexp_extract_all(content, '\pL')) >= 6 AND count(DISTINCT doc_id) OVER (PARTITION BY content) >= 10
    )
), repeated AS (
    SELECT doc_id, place, bool_or(in_run) AS in_run FROM found GROUP BY ALL
), rebuilt AS (
    SELECT doc_id, count(*) AS n_lines, count(place) AS n_removed, count(*) FILTER (in_run) AS n_in_runs,
        coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (place IS NULL), '') AS text
    FROM lines LEFT JOIN (FROM filled JOIN repeated USING (doc_id, place)) USING (doc_id, number)
    GROUP BY doc_id
)
SELECT doc_id, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed_lines,
    coalesce(n_in_runs, 0) AS n_run_lines, n_removed_lines - n_run_lines AS n_single_lines,
    coalesce(rebuilt.text, documents.text) AS text
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""

QUALITY_COUNTS = r"""
WITH parsed AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^ \t-\r]+') AS words,
        list_filter(string_split(whole, chr(10)), lambda line: regexp_matches(line, '[^ \t-\r]')) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING) AS five
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parsed)
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n
    FROM (
        SELECT doc_id, unnest(range(place - 4, place + 1)) AS covered
        FROM (FROM windows WHERE place >= 5 QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[ \t-\r]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM parsed LEFT JOIN repeats USING (doc_id)
"""

URL_RULE_MATCHES = """
WITH rules(rule_host, rule_path) AS (
    VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')
), parsed AS (
    SELECT page_id, u.path, translate(u.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM (SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS u FROM pages)
)
SELECT page_id, host, path, arg_max(rule_host || rule_path, length(rule_host || rule_path)) AS rule
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
GROUP BY ALL
"""

PHRASE_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\n-\r]'
    )), '[^ \t]+') AS words
    FROM documents
), occurrences AS (
    SELECT lang, unnest(list_transform(range(1, len(ahead) + 1), lambda size: ahead[:size])) AS words
    FROM (SELECT lang, unnest(list_transform(words, lambda word, place: words[place:place + 3])) AS ahead FROM pieces)
), frequent AS (
    SELECT lang, words, count(*) AS f FROM occurrences GROUP BY ALL HAVING f >= 30
), contained AS (
    SELECT lang, words[span[1]:span[2]] AS words, max(f) AS longer
    FROM (SELECT *, unnest([[1, 2], [2, 3], [3, 4], [1, 3], [2, 4]]) AS span FROM frequent) AS spans
    WHERE span[2] <= len(spans.words) AND span != [1, len(spans.words)]
    GROUP BY ALL
), cuts AS (
    SELECT lang, words, f AS a, unnest(range(1, len(words))) AS k
    FROM frequent LEFT JOIN contained USING (lang, words)
    WHERE 100 * coalesce(longer, 0) < 80 * f
), scored AS (
    SELECT cuts.lang, array_to_string(cuts.words, ' ') AS phrase, a, head.f AS l, tail.f AS r,
        (2000000::HUGEINT * a // (l + r))::BIGINT AS score
    FROM cuts
    JOIN frequent AS head ON head.lang = cuts.lang AND head.words = cuts.words[:k]
    JOIN frequent AS tail ON tail.lang = cuts.lang AND tail.words = cuts.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""
