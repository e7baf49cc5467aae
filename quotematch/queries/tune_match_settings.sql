WITH grid AS (
    SELECT range::INT AS vector_pct, unnest(range(40, 91, 10))::INT AS threshold_pct
    FROM range(0, 101, 10)
),
judged AS (
    SELECT *, round(vector_pct / 100 * vector_similarity + (1 - vector_pct / 100) * pn_score, 9)
              >= threshold_pct / 100 AS passes
    FROM grid LEFT JOIN ${hybrid_score} ON hybrid_score IS NOT NULL
)
SELECT vector_pct, threshold_pct,
       coalesce(sum(accepts) FILTER (passes), 0)::BIGINT AS true_pos,
       coalesce(sum(refusals) FILTER (passes), 0)::BIGINT AS false_pos,
       coalesce(sum(accepts) FILTER (NOT passes), 0)::BIGINT AS false_neg,
       true_pos / nullif(true_pos + false_pos, 0) AS match_precision,
       true_pos / nullif(true_pos + false_neg, 0) AS match_recall
FROM judged GROUP BY vector_pct, threshold_pct
