WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS t, regexp_extract_all(t, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(t, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, unnest([{start: i, passage: words[i:i + 4]} FOR i IN range(1, len(words) - 3)], max_depth := 2)
    FROM texts
),
repeated AS (SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1),
covered AS (SELECT doc_id, count(DISTINCT start + step) AS n FROM repeated, range(5) steps(step) GROUP BY ALL),
measured AS (
    SELECT doc_id, len(words) AS n_words, len(regexp_extract_all(t, '[^\x20\x09-\x0D]')) AS word_chars,
           len(regexp_extract_all(t, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n, 0) AS n_repeat_words, len(lines) AS n_lines,
           len(regexp_extract_all(t, '[\pL\pM]')) AS n_letters, len(regexp_extract_all(t, '\p{Lu}')) AS n_capitals,
           len([1 FOR line IN lines IF regexp_matches(line, '^[\x20\x09-\x0D]*[-*•‣▪]')]) AS n_bullet_lines,
           len([1 FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[\x20\x09-\x0D]*\z')]) AS n_ellipsis_lines,
           len(regexp_extract_all(t, '[\x00-\x08\x0E-\x1F\x{FFFD}]')) AS n_broken_chars
    FROM texts
    LEFT JOIN covered USING (doc_id)
),
judged AS (
    SELECT *, [
        n_words < 10, 100 * n_repeat_words > 20 * n_words, 100 * n_symbols > 20 * n_words,
        100 * n_capitals > 60 * n_letters, 100 * n_letters < 40 * word_chars, 100 * n_dup_lines > 30 * n_lines,
        word_chars < 3 * n_words, word_chars > 12 * n_words, 100 * n_bullet_lines > 90 * n_lines,
        100 * n_ellipsis_lines > 30 * n_lines, 100 * n_broken_chars > word_chars
    ]::INT[] AS fails
    FROM measured
)
SELECT * EXCLUDE (fails), list_sum([fails[bit + 1] << bit FOR bit IN range(11)])::BIGINT AS failure_bits,
       list_sum(fails[1:2]) > 0 AS base_failed,
       list_sum(fails[1:5]) + fails[11] = 0 AND list_sum(fails[6:10]) <= 1 AS kept, 2 AS policy_version
FROM judged
