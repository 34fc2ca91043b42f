"""DuckDB equivalents of the queries in :mod:`shelfmill.llm.queries` that SQL can express."""

REPEATED_PASSAGES = r"""
    WITH texts AS (
        SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    words AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
            len(words) AS n_words
        FROM texts),
    windows AS (
        SELECT *, string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS passage
        FROM words),
    starts AS (
        SELECT doc_id, word, place, place + 19 <= n_words
            AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeats
        FROM windows),
    judged AS (
        SELECT *, bool_or(repeats) OVER (
            PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed
        FROM starts)
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
            AS kept_sha256
    FROM (SELECT doc_id FROM documents) LEFT JOIN judged USING (doc_id)
    GROUP BY doc_id"""

STRONGEST_COLLOCATIONS = r"""
    WITH lowered AS (
        SELECT coalesce(lang, 'und') AS lang, translate(
            coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
        FROM documents),
    pieces AS (
        SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
        FROM lowered, unnest(regexp_split_to_array(text, '[.,;:!?\x0A-\x0D]')) AS cut(piece)),
    starts AS (SELECT lang, words, generate_subscripts(words, 1) AS place FROM pieces),
    sizes AS (SELECT lang, count(*) AS n FROM starts GROUP BY lang),
    counts AS (
        SELECT lang, words[place:place + more] AS words, count(*) AS f
        FROM starts, range(4) AS lengths(more)
        WHERE place + more <= len(starts.words)
        GROUP BY 1, 2 HAVING f >= 30),
    cuts AS (SELECT *, unnest(range(1, len(words))) AS k FROM counts),
    scored AS (
        SELECT cuts.lang, cuts.words, cuts.f AS a, first.f AS l, rest.f AS r,
            (2000000 * cuts.f::hugeint // (first.f + rest.f))::bigint AS score
        FROM cuts
        JOIN counts AS first ON first.lang = cuts.lang AND first.words = cuts.words[:k]
        JOIN counts AS rest ON rest.lang = cuts.lang AND rest.words = cuts.words[k + 1:]
        QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.words ORDER BY score, k) = 1),
    held AS (
        SELECT lang, words[k:k + more] AS words, max(f) AS longer
        FROM cuts, range(1, 3) AS lengths(more)
        WHERE k + more <= len(cuts.words) AND more + 1 < len(cuts.words)
        GROUP BY 1, 2),
    free AS (
        SELECT *, array_to_string(words, ' ') AS phrase
        FROM scored JOIN sizes USING (lang) LEFT JOIN held USING (lang, words)
        WHERE 100 * coalesce(longer, 0) < 80 * a)
    SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
        phrase, a, l, r, n, score
    FROM free QUALIFY rank <= 2000"""

INFILLING_EXAMPLES = r"""
    WITH drawn AS (
        SELECT doc_id, coalesce(text, '') AS whole,
            regexp_extract_all(whole, '[^\n]*\n|[^\n]+') AS lines, len(lines) AS n,
            [('0x' || substr(sha256('7:' || doc_id), 8 * i + 1, 8))::bigint FOR i IN range(4)] AS h,
            least(h[1] % (n + 1), h[2] % (n + 1)) AS low,
            greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high
        FROM documents),
    cut AS (
        SELECT *, coalesce(array_to_string(lines[:low], ''), '') AS prefix,
            coalesce(array_to_string(lines[low + 1:high], ''), '') AS middle,
            coalesce(array_to_string(lines[high + 1:], ''), '') AS suffix,
            CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') THEN 'plain'
                WHEN h[4] % 100 < 50 THEN 'spm' ELSE 'psm' END AS form
        FROM drawn)
    SELECT doc_id, n, form,
        if(form = 'plain', NULL, length(prefix)) AS prefix_chars,
        if(form = 'plain', NULL, length(middle)) AS middle_chars,
        sha256(CASE form WHEN 'psm' THEN concat('<P>', prefix, '<S>', suffix, '<M>', middle)
            WHEN 'spm' THEN concat('<S>', suffix, '<P>', prefix, '<M>', middle)
            ELSE whole END) AS output_sha256,
        sha256(whole) AS restored_sha256
    FROM cut"""
