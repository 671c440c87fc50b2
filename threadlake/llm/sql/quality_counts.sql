WITH placed AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM document_words
), phrased AS (
    SELECT *, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS phrase
    FROM placed
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), judged AS (
    SELECT *, count(phrase) OVER (PARTITION BY doc_id, phrase) > 1 AS repeats FROM phrased
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING) AS again
    FROM judged
), counted AS (
    SELECT doc_id, count(word) AS n_words, coalesce(sum(length(word)), 0)::BIGINT AS word_chars,
           count(word) FILTER (again) AS n_repeat_words
    FROM documents LEFT JOIN covered USING (doc_id)
    GROUP BY doc_id
), lined AS (
    SELECT doc_id, text, [
        line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')
    ] AS lines
    FROM document_words
)
SELECT doc_id, n_words, word_chars, len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM counted JOIN lined USING (doc_id)
