WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word, 1) OVER along || ' ' || lead(word, 2) OVER along AS phrase
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split)
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY phrase IS NOT NULL
), repeated AS (
    SELECT doc_id, count(DISTINCT word) AS n_repeat_words
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS word
          FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1))
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words,
           body, lines
    FROM split LEFT JOIN repeated USING (doc_id)
), judged AS (
    SELECT * EXCLUDE (body, lines), [
        n_words < 50,
        2 * n_repeat_words > n_words,
        word_chars NOT BETWEEN 3 * n_words AND 12 * n_words,
        10 * n_symbols > n_words,
        10 * n_dup_lines > 3 * len(lines),
        10 * len(regexp_extract_all(body, '\p{Lu}')) > 3 * word_chars,
        10 * len(regexp_extract_all(body, '[0-9]')) > 3 * word_chars,
        10 * len([1 FOR line IN lines IF regexp_matches(line, '^[[:space:]]*[-*•‣◦][[:space:]]')]) > 9 * len(lines),
        10 * len([1 FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[[:space:]]*$')]) > 3 * len(lines),
        2 * len([1 FOR line IN lines IF regexp_matches(line, '[.!?"''”。][[:space:]]*$')]) < len(lines),
        n_words > 100000
    ] AS fails, [
        'too_few_words', 'repeated_phrases', 'odd_word_length', 'many_symbols', 'repeated_lines', 'shouting',
        'mostly_digits', 'bullet_list', 'trailing_off', 'unfinished_lines', 'too_many_words'
    ] AS rules
    FROM measured
)
SELECT * EXCLUDE (fails, rules), fails[1] OR fails[2] AS base_failed,
       NOT list_bool_or(list_select(fails, [1, 2, 3, 4, 6, 7]))
           AND list_sum(list_select(fails, [5, 8, 9, 10])::INTEGER[]) <= 1 AS kept,
       list_sum([fails[i]::BIGINT << (i - 1) FOR i IN range(1, 12)])::BIGINT AS failure_bits,
       coalesce(array_to_string(list_where(rules, fails), ','), '') AS failed_rules, '2-standard' AS policy
FROM judged
