"""DuckDB reference queries for the evaluation jobs. Not designed to run at scale."""

_PER_CLASS = """
classes AS (SELECT DISTINCT model_name, unnest([true_label, predicted_label]) AS label FROM cases),
tallies AS (
    SELECT model_name, label, count(*) FILTER (true_label = label) AS support,
        count(*) FILTER (predicted_label = label) AS predicted,
        count(*) FILTER (true_label = label AND predicted_label = label) AS hits
    FROM classes JOIN cases USING (model_name) GROUP BY ALL),
per_class AS (
    SELECT *, if(predicted > 0, hits / predicted, 0) AS p, if(support > 0, hits / support, 0) AS r,
        if(hits > 0, 2 * p * r / (p + r), 0) AS f
    FROM tallies)
"""

_WITH_URGENCY_CASES = f"""
WITH cases AS (
    SELECT DISTINCT case_id, model_name, true_urgency AS true_label, predicted_urgency AS predicted_label
    FROM maintenance_scores WHERE true_urgency IN (0, 1, 2, 3) AND predicted_urgency IN (0, 1, 2, 3)),
{_PER_CLASS}"""

_WITH_FAULT_CASES = f"""
WITH scores AS (
    SELECT DISTINCT * FROM fault_scores
    WHERE len(probabilities) = 19 AND len([p FOR p IN probabilities IF isfinite(p)]) = 19),
cases AS (
    SELECT model_name, true_label, (list_position(probabilities, list_max(probabilities)) - 1)::INT AS predicted_label
    FROM scores WHERE true_label BETWEEN 0 AND 18),
{_PER_CLASS}"""

_WITH_MAINTENANCE_CASES = """
WITH scores AS (SELECT DISTINCT * FROM maintenance_scores),
cases AS (
    SELECT model_name, true_needed = 1 AS needed, needed_probability AS probability
    FROM scores WHERE true_needed IN (0, 1) AND isfinite(needed_probability)),
risks AS (
    SELECT case_id, model_name, predicted_urgency,
        least(1, (needed_probability * (1 + 0.25::DOUBLE * predicted_urgency) + greatest(0, 1 - predicted_days / 365)
            + greatest(0, -if(isfinite(decision_value), decision_value, 0) / 2)) / 3) AS risk_score,
        CASE WHEN risk_score < 0.25 THEN 'Low' WHEN risk_score < 0.5 THEN 'Medium'
            WHEN risk_score < 0.75 THEN 'High' ELSE 'Critical' END AS risk_category
    FROM scores WHERE isfinite(needed_probability) AND isfinite(predicted_days) AND predicted_urgency BETWEEN 0 AND 3)
"""

SOFT_VOTE = f"""{_WITH_FAULT_CASES},
means AS (
    SELECT case_id, code, avg(p) AS mean, count(*)::INT AS models, max(avg(p)) OVER (PARTITION BY case_id) AS best
    FROM (SELECT case_id, unnest(probabilities) AS p, unnest(range(19)) AS code FROM scores) GROUP BY case_id, code)
SELECT case_id, models, list(mean ORDER BY code) AS mean_probabilities,
    min(code) FILTER (mean >= best - 1e-12)::INT AS predicted_label,
    arg_min(mean, code) FILTER (mean >= best - 1e-12) AS confidence
FROM means WHERE models >= 2 GROUP BY case_id, models"""

_WEIGHTED_METRICS = """
SELECT model_name, sum(support)::BIGINT AS cases, sum(hits) / sum(support) AS accuracy,
    weighted_avg(p, support) AS precision, weighted_avg(r, support) AS recall, weighted_avg(f, support) AS f1
FROM per_class GROUP BY model_name"""

_CLASS_REPORT_SELECT = """
SELECT model_name, label::VARCHAR AS label, p AS precision, r AS recall, f AS f1, support FROM per_class
UNION ALL SELECT model_name, 'macro', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM per_class GROUP BY 1
UNION ALL SELECT model_name, 'weighted', weighted_avg(p, support), weighted_avg(r, support), weighted_avg(f, support),
    sum(support)::BIGINT
FROM per_class GROUP BY 1"""

LEADERBOARD = f"""{_WITH_FAULT_CASES}
SELECT *, row_number() OVER (ORDER BY accuracy DESC, model_name)::INT AS rank, accuracy >= 0.95 AS target_met,
    greatest(0, 0.95 - accuracy) AS gap_to_target
FROM ({_WEIGHTED_METRICS})"""

CLASS_REPORT = _WITH_FAULT_CASES + _CLASS_REPORT_SELECT

URGENCY_METRICS = _WITH_URGENCY_CASES + _WEIGHTED_METRICS

URGENCY_CLASS_REPORT = _WITH_URGENCY_CASES + _CLASS_REPORT_SELECT

CONFUSION_MATRIX = f"""{_WITH_FAULT_CASES}
SELECT t.model_name, t.label AS true_label, p.label AS predicted_label, count(c.model_name) AS cases
FROM classes t JOIN classes p USING (model_name)
    LEFT JOIN cases c ON c.model_name = t.model_name AND c.true_label = t.label AND c.predicted_label = p.label
GROUP BY 1, 2, 3"""

BINARY_METRICS = f"""{_WITH_MAINTENANCE_CASES},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name ORDER BY probability)
        + (count(*) OVER (PARTITION BY model_name, probability) - 1) / 2 AS mid_rank
    FROM cases),
outcomes AS (
    SELECT model_name, count(*) FILTER (needed AND probability > 0.5) AS tp,
        count(*) FILTER (NOT needed AND probability > 0.5) AS fp, count(*) FILTER (needed AND probability <= 0.5) AS fn,
        count(*) FILTER (NOT needed AND probability <= 0.5) AS tn, sum(mid_rank) FILTER (needed) AS rank_sum
    FROM ranked GROUP BY model_name)
SELECT model_name, tp, fp, fn, tn, (tp + tn) / (tp + fp + fn + tn) AS accuracy,
    if(tp > 0, tp / (tp + fp), 0) AS precision, if(tp > 0, tp / (tp + fn), 0) AS recall,
    if(tp > 0, 2 * tp / (2 * tp + fp + fn), 0) AS f1, fp / nullif(fp + tn, 0) AS false_positive_rate,
    (rank_sum - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (fp + tn), 0) AS roc_auc,
    coalesce(accuracy >= 0.9 AND false_positive_rate <= 0.1, false) AS passes
FROM outcomes"""

SCORE_CURVES = f"""{_WITH_MAINTENANCE_CASES}
SELECT DISTINCT model_name, probability AS threshold, count(*) FILTER (needed) OVER at_or_above AS tp,
    count(*) FILTER (NOT needed) OVER at_or_above AS fp, tp / nullif(count(*) FILTER (needed) OVER model, 0) AS recall,
    fp / nullif(count(*) FILTER (NOT needed) OVER model, 0) AS false_positive_rate, tp / (tp + fp) AS precision
FROM cases WINDOW model AS (PARTITION BY model_name), at_or_above AS (model ORDER BY probability DESC)"""

FAILURE_TIME_ERRORS = f"""{_WITH_MAINTENANCE_CASES}
SELECT model_name, count(*) AS cases, count(*) FILTER (true_days = 0) AS zero_cases,
    avg((true_days - predicted_days) ** 2) AS mse, sqrt(mse) AS rmse, avg(abs(true_days - predicted_days)) AS mae,
    100 * avg(abs((true_days - predicted_days) / nullif(true_days, 0))) AS mape,
    1 - mse / nullif(var_pop(true_days), 0) AS r2
FROM scores WHERE isfinite(true_days) AND isfinite(predicted_days) GROUP BY model_name"""

DECISION_HISTOGRAM = f"""{_WITH_MAINTENANCE_CASES},
decisions AS (SELECT model_name, decision_value AS v FROM scores WHERE isfinite(decision_value)),
bins AS (
    SELECT model_name, min(v) - if(min(v) = max(v), 0.5, 0) AS lo, max(v) + if(min(v) = max(v), 0.5, 0) AS hi,
        unnest(range(30))::INT AS bin
    FROM decisions GROUP BY model_name)
SELECT b.model_name, bin, lo + bin * (hi - lo) / 30 AS lower_edge, lo + (bin + 1) * (hi - lo) / 30 AS upper_edge,
    count(*) FILTER (least(29, floor(30 * (v - lo) / (hi - lo))) = bin) AS cases
FROM bins b JOIN decisions USING (model_name) GROUP BY ALL"""

RISK_SCORES = f"""{_WITH_MAINTENANCE_CASES}
SELECT case_id, model_name, ['Low', 'Medium', 'High', 'Critical'][predicted_urgency + 1] AS urgency_name,
    risk_score, risk_category
FROM risks"""

RISK_DISTRIBUTION = f"""{_WITH_MAINTENANCE_CASES}
SELECT model_name, risk_category, count(*) AS cases, count(*) / sum(count(*)) OVER model AS share,
    avg(risk_score) AS mean_risk, sum(sum(risk_score)) OVER model / sum(count(*)) OVER model AS model_mean_risk,
    {", ".join(f"count(*) FILTER (predicted_urgency = {level}) AS urgency_{level}" for level in range(4))}
FROM risks GROUP BY model_name, risk_category WINDOW model AS (PARTITION BY model_name)"""
