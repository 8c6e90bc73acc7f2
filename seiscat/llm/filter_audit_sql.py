"""The filter audit stated in SQL, to compare the Spark result with."""

FILTER_AUDIT_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
checks AS (
    SELECT t.doc_id, part, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic, MAP {
        'A': len(words) < 50,
        'B': 100 * len(list_distinct(words)) < 65 * len(words),
        'C': 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 5 * length(text),
        'D': regexp_matches(text, '[#$%&*|]'),
        'E': t.doc_id > min(t.doc_id) OVER (PARTITION BY text)} AS fails
    FROM texts t LEFT JOIN labels l ON l.doc_id = t.doc_id),
orders(filter_order) AS (
    SELECT '' UNION ALL
    SELECT filter_order || f FROM orders, (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS f) WHERE NOT contains(filter_order, f)),
walks AS (
    SELECT *, coalesce(list_min([i FOR i IN range(1, 6) IF fails[filter_order[i]]]), 6) AS removed_at,
           len([f FOR f IN map_values(fails) IF f]) AS n_failed
    FROM checks, orders WHERE length(filter_order) = 5),
sums AS (
    SELECT part, filter_order, CAST(step AS INTEGER) AS step,
           count_if(removed_at > step) AS kept,
           count_if(removed_at = step) AS removed,
           count_if(removed_at < step AND fails[filter_order[step]]) AS redundant,
           count_if(n_failed = 1 AND fails[filter_order[step]]) AS unique_fails,
           count_if(removed_at = step AND good) AS good_lost,
           count_if(removed_at = step AND toxic) AS toxic_lost
    FROM walks, range(1, 6) steps(step) GROUP BY ALL)
SELECT part, filter_order, step,
       CAST(kept AS BIGINT) AS kept, CAST(removed AS BIGINT) AS removed, CAST(redundant AS BIGINT) AS redundant,
       CAST(unique_fails AS BIGINT) AS unique_fails, CAST(good_lost AS BIGINT) AS good_lost, CAST(toxic_lost AS BIGINT) AS toxic_lost,
       CAST(sum(removed) OVER (PARTITION BY part, filter_order[step]) AS BIGINT) AS shapley
FROM sums
"""
