"""DuckDB SQL equivalents of the queries in `whalewatch.queries.evaluation`."""

from whalewatch.queries.shared_sql import WITH_FINANCE

_WITH_SCORES = f"""{WITH_FINANCE},
scored AS (SELECT * FROM legacy_scores JOIN outcomes USING (client_id)),
points AS (
    SELECT horizon, threshold, if(threshold > 0.2, 'High precision', 'High recall') AS point_kind
    FROM (SELECT horizon, unnest(thresholds)::DOUBLE AS threshold FROM (VALUES
        ('ftd_0w', [0.05, 0.04]), ('ftd_2w', [0.35, 0.05]), ('ftd_4w', [0.61, 0.05]),
        ('ftd_6w', [0.57, 0.05]), ('ftd_8w', [0.4, 0.065]), ('std_0w', [0.45, 0.075]),
        ('std_4w', [0.65, 0.09])) v(horizon, thresholds))),
curve AS (
    SELECT horizon, row_number() OVER w AS point_no, prob AS threshold,
        sum(sum(label::INT)) OVER w / sum(count(*)) OVER w AS "precision",
        sum(sum(label::INT)) OVER w
            / nullif(sum(sum(label::INT)) OVER (PARTITION BY horizon), 0) AS recall
    FROM scored GROUP BY horizon, prob WINDOW w AS (PARTITION BY horizon ORDER BY prob DESC)
    UNION ALL SELECT DISTINCT horizon, 0, NULL, 1, 0 FROM scored),
leads AS (
    SELECT horizon, threshold,
        floor((epoch_us(crossed_at) - epoch_us(cutoff)) / 86400e6)::BIGINT AS lead_days
    FROM scored JOIN points USING (horizon) JOIN cutoffs USING (client_id, horizon)
        JOIN crossings USING (client_id)
    WHERE label AND prob > threshold AND lead_days > 0)"""

_CONFUSION_COUNTS = """
    count(*) FILTER (WHERE NOT label AND prob <= threshold) AS tn,
    count(*) FILTER (WHERE NOT label AND prob > threshold) AS fp,
    count(*) FILTER (WHERE label AND prob <= threshold) AS fn,
    count(*) FILTER (WHERE label AND prob > threshold) AS tp"""

_METRIC_COLUMNS = """
    (tp + tn) / (tn + fp + fn + tp) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    fp / nullif(fp + tn, 0) AS fpr,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"""


def _divide_half_even(numerator: str, denominator: str) -> str:
    return f"round_even(({numerator}) / nullif({denominator}, 0), 0)"


BINARY_METRICS = f"""{_WITH_SCORES}
SELECT *, {_METRIC_COLUMNS} FROM (
    SELECT horizon, threshold, {_CONFUSION_COUNTS}
    FROM (SELECT *, unnest([0.05, 0.5])::DOUBLE AS threshold FROM scored) GROUP BY ALL)"""

THRESHOLD_SWEEP = f"""{_WITH_SCORES}
SELECT *, {_METRIC_COLUMNS} FROM (
    SELECT horizon, threshold_pct, {_CONFUSION_COUNTS}
    FROM scored, (SELECT n::INT AS threshold_pct, n / 100 AS threshold FROM range(100) r(n))
    GROUP BY ALL)"""

WEIGHTED_METRICS = f"""{_WITH_SCORES},
classes AS (
    SELECT horizon, class, sum((label = class)::INT) AS members,
        sum(((prob > 0.5) = class)::INT) AS chosen,
        sum((label = class AND (prob > 0.5) = class)::INT) AS hits,
        coalesce(hits / nullif(chosen, 0), 0) AS p, coalesce(hits / nullif(members, 0), 0) AS r
    FROM (SELECT *, unnest([true, false]) AS class FROM scored) GROUP BY horizon, class)
SELECT horizon, sum(hits) / sum(members) AS accuracy,
    sum(p * members) / sum(members) AS weighted_precision,
    sum(r * members) / sum(members) AS weighted_recall,
    sum(coalesce(2 * p * r / nullif(p + r, 0), 0) * members) / sum(members) AS weighted_f1
FROM classes GROUP BY horizon"""

OPERATING_POINT_REPORT = f"""{_WITH_SCORES}
SELECT horizon, threshold,
    coalesce({_divide_half_even("1000 * tp", "tp + fn")} / 1000, 0) AS recall,
    coalesce({_divide_half_even("1000 * tp", "tp + fp")} / 1000, 0) AS "precision",
    {_divide_half_even("1000 * fp", "fp + tn")} / 1000 AS fpr, tp + fn AS positives, fp, tp,
    (tp + fn) / (SELECT nullif(count(*), 0) FROM scored WHERE label AND horizon = 'ftd_0w')
        AS share_of_ftd
FROM (SELECT horizon, threshold, {_CONFUSION_COUNTS}
      FROM points LEFT JOIN scored USING (horizon) GROUP BY ALL)"""

PR_CURVE = f"{_WITH_SCORES} SELECT * FROM curve"

PR_AUC = f"""{_WITH_SCORES},
steps AS (
    SELECT horizon, recall - lag(recall) OVER w AS rise, "precision" AS p,
        lag("precision") OVER w AS q
    FROM curve WINDOW w AS (PARTITION BY horizon ORDER BY point_no))
SELECT horizon,
    (SELECT count(*) FROM scored WHERE label AND scored.horizon = steps.horizon) AS positives,
    sum(rise * (p + q) / 2) AS area,
    sum(rise * (least(p, 0.937) + least(q, 0.937)) / 2) AS capped_area
FROM steps GROUP BY horizon"""

ROC_AUC = f"""{_WITH_SCORES},
ranked AS (
    SELECT horizon, label, rank() OVER (PARTITION BY horizon ORDER BY prob)
        + (count(*) OVER (PARTITION BY horizon, prob) - 1) / 2 AS mean_rank
    FROM scored)
SELECT horizon, count(*) FILTER (WHERE label) AS positives,
    count(*) FILTER (WHERE NOT label) AS negatives,
    (sum(mean_rank) FILTER (WHERE label) - positives * (positives + 1) / 2)
        / nullif(positives * negatives, 0) AS area
FROM ranked GROUP BY horizon"""

TRUE_POSITIVE_VALUE = f"""{_WITH_SCORES}
SELECT points.*, count(total) AS tp,
    {_divide_half_even("(100 * sum(total))::BIGINT", "100 * count(total)")}::BIGINT AS mean_total_deposit
FROM points LEFT JOIN scored ON scored.horizon = points.horizon AND label AND prob > threshold
GROUP BY points.horizon, threshold, point_kind"""

PREDICTION_LEAD_TIME = f"""{_WITH_SCORES}
SELECT horizon, threshold, point_kind, count(lead_days) AS client_count,
    median(lead_days) / 7 AS median_weeks, avg(lead_days) / 7 AS mean_weeks
FROM points LEFT JOIN leads USING (horizon, threshold) GROUP BY ALL"""

LEAD_TIME_HISTOGRAM = f"""{_WITH_SCORES},
slots AS (
    SELECT horizon, threshold, min(lead_days) AS min_days, max(lead_days) AS max_days,
        unnest(range(104))::INT AS bin_no
    FROM leads GROUP BY horizon, threshold)
SELECT horizon, threshold, bin_no, min_days, max_days,
    count(*) FILTER (WHERE bin_no = if(min_days = max_days, 52,
        least(104 * (lead_days - min_days) // nullif(max_days - min_days, 0), 103))) AS client_count
FROM slots JOIN leads USING (horizon, threshold) GROUP BY ALL"""

PREDICTION_EXPORT = f"""{WITH_FINANCE}
SELECT client_id, prob > 0.25 AS prediction, earlier::DOUBLE AS deposit_at_prediction
FROM legacy_scores JOIN early USING (client_id, horizon)
WHERE horizon = 'std_4w' AND cutoff IS NOT NULL
    AND client_id IN (SELECT client_id FROM validation_cohort)"""

PREDICTION_OVERRIDES = f"""{WITH_FINANCE}
SELECT client_id, prob, prob > 0.25 AS prediction, reason IS NOT NULL AS decision, reason
FROM (
    SELECT *, CASE WHEN prob > 0.25 THEN 'model'
        WHEN client_id IN (SELECT client_id FROM override_list) THEN 'listed'
        WHEN total > 500 AND earlier > 100 AND earlier < 250 THEN 'late_riser' END AS reason
    FROM legacy_scores LEFT JOIN early USING (client_id, horizon) LEFT JOIN totals USING (client_id)
    WHERE horizon = 'std_4w')"""
