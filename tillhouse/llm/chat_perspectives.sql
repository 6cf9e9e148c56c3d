-- Every conversation as each participant sees it.
WITH turns AS (
    SELECT DISTINCT conv_id, turn, role, coalesce(text, '') AS text FROM conversations
), rendered AS (
    SELECT *, role = perspective AS is_own,
           '<|im_start|>' || CASE WHEN is_own THEN 'assistant'
                                  WHEN role = 'system' THEN 'system'
                                  ELSE coalesce('user name=' || role, 'user') END || chr(10) AS head,
           regexp_replace(text, '<(\|im_(start|end)\|>)', '< \1', 'g') || '<|im_end|>' AS body
    FROM turns
    JOIN (SELECT DISTINCT conv_id, role AS perspective FROM turns WHERE role <> 'system')
    USING (conv_id)
), placed AS (
    SELECT *, sum(length(head || body) + 1) OVER (
        PARTITION BY conv_id, perspective ORDER BY turn NULLS LAST, role NULLS LAST, text
    ) - 1 AS stop
    FROM rendered
)
SELECT conv_id, 0 AS part, perspective,
       string_agg(head || body || chr(10), '' ORDER BY stop) AS text,
       list({'start': (stop - length(body))::INT, 'end': stop::INT} ORDER BY stop)
           FILTER (is_own) AS loss_spans,
       count(*) AS n_turns,
       (sum(length(body)) FILTER (is_own))::BIGINT AS n_loss_chars
FROM placed
GROUP BY ALL
