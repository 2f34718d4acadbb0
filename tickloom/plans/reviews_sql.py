"""Reference SQL for the queries in :mod:`tickloom.plans.reviews`."""

_UNPIVOTED_FEATURES = """cells AS (
    SELECT review_id, reviewed_on < '2024-01-01' AS is_train, defaulted, feature,
        if(isfinite(raw), raw + 0, NULL) AS x
    FROM credit_reviews UNPIVOT INCLUDE NULLS (
        raw FOR feature IN (leverage, liquidity, margin, growth, firm_age, par_value, spread_bp)
    )
)"""

_FEATURES = "['leverage', 'liquidity', 'margin', 'growth', 'firm_age']"

COLUMN_PROFILE = f"""
WITH {_UNPIVOTED_FEATURES}
SELECT feature AS column_name, count(*) AS n_rows, count(*) - count(x) AS n_missing,
    count(DISTINCT x) AS n_distinct, min(x) AS min_value, max(x) AS max_value, avg(x) AS mean,
    stddev_samp(x) AS stddev, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
    quantile_cont(x, 0.75) AS q3
FROM cells GROUP BY ALL
UNION ALL BY NAME
SELECT column_name, count(*) AS n_rows, count(*) - count(x) AS n_missing,
    count(DISTINCT x) AS n_distinct
FROM credit_reviews UNPIVOT INCLUDE NULLS (x FOR column_name IN (symbol, sector, auditor, grade))
GROUP BY ALL
"""

COLUMN_CORRELATIONS = f"""
WITH {_UNPIVOTED_FEATURES},
pairs AS (
    SELECT a.feature AS col_a, b.feature AS col_b, a.x + 0 * b.x AS x, b.x + 0 * a.x AS y
    FROM cells a JOIN cells b ON a.review_id = b.review_id AND a.feature < b.feature
)
SELECT col_a, col_b, count(x) AS n_rows,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS r
FROM pairs GROUP BY ALL
"""

SUMMARY_CUBE = """
SELECT grouping(review_year, sector, grade)::INT AS subtotal_id, review_year, sector, grade,
    count(*) AS n_reviews, count(DISTINCT symbol) AS n_symbols,
    avg(defaulted) FILTER (defaulted IN (0, 1)) AS default_rate,
    avg(spread_bp) FILTER (isfinite(spread_bp)) AS mean_spread
FROM (SELECT *, year(reviewed_on)::INT AS review_year FROM credit_reviews)
GROUP BY CUBE (review_year, sector, grade) HAVING count(*) > 0
"""

IMPUTED_BY_SECTOR = """
WITH known AS (
    SELECT review_id, sector, if(isfinite(leverage), leverage, NULL) AS a,
        if(isfinite(liquidity), liquidity, NULL) AS b
    FROM credit_reviews
)
SELECT review_id, sector, coalesce(a, avg(a) OVER peers) AS leverage,
    coalesce(b, median(b) OVER peers) AS liquidity,
    a IS NULL AND leverage IS NOT NULL AS leverage_filled,
    b IS NULL AND liquidity IS NOT NULL AS liquidity_filled
FROM known WINDOW peers AS (PARTITION BY sector)
"""

SCALED_FEATURES = f"""
WITH {_UNPIVOTED_FEATURES},
learned AS (
    SELECT feature, avg(x) AS mean, stddev_samp(x) AS deviation, min(x) AS low, max(x) AS high
    FROM cells WHERE is_train GROUP BY ALL
)
SELECT review_id, feature,
    if(low = high AND x IS NOT NULL, 0, (x - mean) / deviation) AS z_score,
    if(low = high AND x IS NOT NULL, 0, (x - low) / (high - low)) AS min_max
FROM cells LEFT JOIN learned USING (feature) WHERE feature <> 'spread_bp'
"""

ENCODED_CATEGORIES = """
WITH cells AS (
    SELECT review_id, reviewed_on, name, x
    FROM credit_reviews UNPIVOT INCLUDE NULLS (x FOR name IN (sector, auditor, symbol))
),
numbered AS (
    SELECT name, x, row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, x) - 1 AS number
    FROM cells WHERE reviewed_on < '2024-01-01' AND x IS NOT NULL GROUP BY name, x
),
encoded AS (
    SELECT review_id, name,
        coalesce(number, (SELECT count(*) FROM numbered n WHERE n.name = cells.name))::INT AS number
    FROM cells LEFT JOIN numbered USING (name, x)
)
SELECT review_id, max(number) FILTER (name = 'sector') AS sector_index,
    max(number) FILTER (name = 'auditor') AS auditor_index,
    max(number) FILTER (name = 'symbol') AS symbol_index
FROM encoded GROUP BY ALL
"""

TRAINING_SET = f"""
WITH {_UNPIVOTED_FEATURES},
used AS (SELECT * FROM cells WHERE defaulted IN (0, 1) AND feature IN {_FEATURES}),
bounds AS (
    SELECT feature, quantile_cont(x, [0.01, 0.5, 0.99]) AS q FROM used WHERE is_train GROUP BY ALL
),
treated AS (
    SELECT used.* REPLACE (least(greatest(coalesce(x, q[2]), q[1]), q[3]) AS x)
    FROM used LEFT JOIN bounds USING (feature)
),
learned AS (
    SELECT feature, avg(x) AS mean, stddev_samp(x) AS deviation FROM treated WHERE is_train
    GROUP BY feature HAVING min(x) < max(x)
)
SELECT review_id, if(is_train, 'train', 'test') AS split,
    list(coalesce((x - mean) / deviation, 0) ORDER BY list_position({_FEATURES}, feature))
        AS features,
    defaulted::DOUBLE AS label
FROM treated LEFT JOIN learned USING (feature) GROUP BY ALL
"""

FEATURE_DRIFT = f"""
WITH {_UNPIVOTED_FEATURES},
sorted AS (
    SELECT feature, list(x ORDER BY x) AS xs FROM cells WHERE is_train AND x IS NOT NULL
    GROUP BY ALL
),
cut AS (
    SELECT feature, [xs[(i * len(xs) + 9) // 10] FOR i IN range(1, 10)] AS edges FROM sorted
),
binned AS (
    SELECT feature, is_train,
        if(x IS NULL, 10, coalesce(len([edge FOR edge IN edges IF edge < x]), 0)) AS bin
    FROM cells LEFT JOIN cut USING (feature)
),
counts AS (
    SELECT feature, bin, count(*) FILTER (is_train) AS a, count(*) FILTER (NOT is_train) AS b
    FROM (SELECT feature, unnest(range(11)) AS bin FROM unnest({_FEATURES}) f(feature))
    LEFT JOIN binned USING (feature, bin) GROUP BY ALL
),
shares AS (
    SELECT *, (a + 0.5) / (sum(a) OVER bins + 5.5)::DOUBLE AS p,
        (b + 0.5) / (sum(b) OVER bins + 5.5)::DOUBLE AS q
    FROM counts WINDOW bins AS (PARTITION BY feature)
)
SELECT feature, sum(a)::BIGINT AS n_train, sum(b)::BIGINT AS n_test,
    sum((q - p) * ln(q / p)) AS drift
FROM shares GROUP BY ALL
"""

ARREARS_SCORES = """
SELECT review_id, symbol,
    CASE WHEN len(arrears) = 6 AND len([x FOR x IN arrears IF isfinite(x)]) = 6
        THEN 1 / (1 + exp(3 - 0.01 * arrears[1] - 0.02 * arrears[2] - 0.03 * arrears[3]
            - 0.05 * arrears[4] - 0.08 * arrears[5] - 0.13 * arrears[6])) END AS prediction
FROM credit_reviews
"""

PRIOR_GRADE_METRICS = """
WITH graded AS (
    SELECT grade, prior_grade FROM credit_reviews
    WHERE grade IS NOT NULL AND prior_grade IS NOT NULL
),
counts AS (
    SELECT class_name, count(*) FILTER (grade = class_name) AS support,
        count(*) FILTER (prior_grade = class_name) AS n_predicted,
        count(*) FILTER (grade = prior_grade) AS n_correct
    FROM (SELECT grade AS class_name FROM graded UNION SELECT prior_grade FROM graded)
    JOIN graded ON class_name IN (grade, prior_grade) GROUP BY ALL
)
SELECT *, n_correct / nullif(n_predicted, 0) AS "precision",
    n_correct / nullif(support, 0) AS recall,
    if(support > 0 AND n_predicted > 0, 2 * n_correct / (support + n_predicted), NULL) AS f1
FROM counts
"""

LEVERAGE_RANKING_METRICS = """
WITH ranked AS (
    SELECT year(reviewed_on)::INT AS review_year, defaulted,
        (rank() OVER up + count(*) OVER up) / 2 AS place,
        sum(defaulted) OVER up AS positives_up_to, sum(1 - defaulted) OVER up AS negatives_up_to,
        (sum(defaulted) OVER yearly)::BIGINT AS p, (sum(1 - defaulted) OVER yearly)::BIGINT AS n
    FROM credit_reviews WHERE isfinite(leverage) AND defaulted IN (0, 1)
    WINDOW yearly AS (PARTITION BY year(reviewed_on)),
        up AS (PARTITION BY year(reviewed_on) ORDER BY leverage)
)
SELECT review_year, p AS n_positive, n AS n_negative,
    (sum(place * defaulted) - p * (p + 1) / 2) / nullif(p * n, 0) AS auc,
    max(abs(positives_up_to / nullif(p, 0) - negatives_up_to / nullif(n, 0))) AS ks
FROM ranked GROUP BY review_year, p, n
"""
