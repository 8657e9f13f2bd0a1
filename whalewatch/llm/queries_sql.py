"""Reference DuckDB SQL that defines the expected output of the exact corpus reports."""

from __future__ import annotations

SUBSTRING_DEDUP = r"""
    WITH split AS (
        SELECT row_number() OVER () AS row_no, doc_id,
            regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    placed AS (
        SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
    windows AS (
        SELECT *, count(*) OVER ahead AS length, string_agg(word, ' ') OVER ahead AS content
        FROM placed
        WINDOW ahead AS (
            PARTITION BY row_no ORDER BY place ROWS BETWEEN 0 PRECEDING AND 34 FOLLOWING)),
    counted AS (
        SELECT *, length = 35 AND count(*) OVER (PARTITION BY content) > 1 AS repeated
        FROM windows),
    judged AS (
        SELECT *,
            bool_or(repeated) OVER (PARTITION BY row_no ORDER BY place ROWS 34 PRECEDING) AS removed
        FROM counted),
    kept AS (
        SELECT row_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
        FROM judged WHERE NOT removed GROUP BY row_no)
    SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
        sha256(coalesce(kept_text, '')) AS kept_sha256
    FROM split LEFT JOIN kept USING (row_no)"""

EXACT_DEDUP = r"""
    WITH normalised AS (
        SELECT doc_id, length(coalesce(text, '')) AS chars,
            regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
        FROM documents)
    SELECT doc_id, first(doc_id) OVER best_first AS keep_id,
        count(*) OVER (PARTITION BY content) AS group_size,
        row_number() OVER best_first = 1 AS kept, sha256(content) AS text_sha256
    FROM normalised
    WINDOW best_first AS (PARTITION BY content ORDER BY chars DESC, doc_id NULLS LAST)"""
