WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS content,
        regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), stop_words AS (
    SELECT DISTINCT unnest([word, upper(word[1]) || word[2:]]) AS word
    FROM unnest(string_split(
        'a and are as at be by for from have in is it of on that the this to was with '
        || 'als auf das dem den der des die ein eine für im ist mit nicht sich und von zu '
        || 'au avec dans de du en est et la le les par pas pour que qui sur un une '
        || 'al con del el es las lo los no para por se su una y', ' ')) AS listed(word)
), positions AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS position FROM texts
), word_counts AS (
    SELECT doc_id, sum(length(word)) AS chars, count(stop_words.word) AS stops
    FROM positions LEFT JOIN stop_words USING (word)
    GROUP BY doc_id
), windows AS (
    SELECT doc_id, position,
        word || ' ' || lead(word, 1) OVER in_order || ' ' || lead(word, 2) OVER in_order AS content
    FROM positions
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY position)
), repeats AS (
    SELECT doc_id, count(DISTINCT position + step) AS covered
    FROM (FROM windows QUALIFY count(content) OVER (PARTITION BY doc_id, content) > 1),
        range(3) AS steps(step)
    GROUP BY doc_id
), lines AS (
    SELECT doc_id, line, count(*) AS times
    FROM (SELECT doc_id, unnest(string_split(content, chr(10))) AS line FROM texts)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    GROUP BY ALL
), line_counts AS (
    SELECT doc_id, sum(times) AS n_lines, sum(times - 1) AS again,
        sum(times * length(line)) AS line_chars, sum((times - 1) * length(line)) AS chars_again,
        sum(times) FILTER (regexp_matches(line, '^[ \t]*[-*•‣◦]')) AS bullets,
        sum(times) FILTER (regexp_matches(line, '(\.\.\.|…)[ \t\r]*$')) AS ellipses
    FROM lines
    GROUP BY doc_id
), judged AS (
    SELECT doc_id, len(words) AS n_words, coalesce(chars, 0)::BIGINT AS word_chars,
        len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
        coalesce(again, 0)::BIGINT AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
        concat_ws(',',
            if(n_words < 50, 'too_short', NULL),
            if(100 * n_repeat_words > 50 * n_words, 'repeated_words', NULL),
            if(word_chars NOT BETWEEN 3 * n_words AND 12 * n_words, 'word_length', NULL),
            if(100 * n_symbols > 10 * n_words, 'symbols', NULL),
            if(100 * stops < 3 * n_words, 'few_stop_words', NULL),
            if(100 * chars_again > 30 * line_chars, 'repeated_lines', NULL),
            if(100 * bullets > 90 * n_lines, 'bullet_lines', NULL),
            if(100 * ellipses > 30 * n_lines, 'ellipsis_lines', NULL)) AS failed_rules
    FROM texts
    LEFT JOIN word_counts USING (doc_id)
    LEFT JOIN repeats USING (doc_id)
    LEFT JOIN line_counts USING (doc_id)
)
SELECT * EXCLUDE (failed_rules), failed_rules = '' AS kept, failed_rules FROM judged
