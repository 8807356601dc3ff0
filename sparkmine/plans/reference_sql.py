"""Reference SQL (DuckDB dialect) stating what deterministic jobs return.

Each constant is a plain SQL query over the raw tables, registered as views
under their own names.  The test suite runs them in DuckDB and compares the
results with the Spark jobs of the same name.
"""

from __future__ import annotations

_NUM = ["age", "income", "balance", "duration_months", "amount", "rate", "dependents"]
_NOM = ["purpose", "housing", "employment", "phone", "grade"]
_BIN = ["age", "income", "balance", "amount", "rate"]


def _clean(x: str) -> str:
    return f"lower(regexp_replace({x}, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g'))"


def _nan(x: str) -> str:
    return f"CASE WHEN isnan({x}) THEN NULL ELSE {x} END"


# One row per case_id, NaN as NULL, nominal text and outcome cleaned.
CLEAN_CASES_CTE = (
    "c0 AS (SELECT DISTINCT ON (case_id) * FROM cases ORDER BY case_id), "
    "c AS (SELECT case_id, branch, opened_at, "
    + ", ".join(f"{_nan(x)} AS {x}" for x in _NUM)
    + ", "
    + ", ".join(f"{_clean(x)} AS {x}" for x in _NOM)
    + f", weight, {_clean('outcome')} AS outcome FROM c0)"
)

# Current version of each reading; values present.
CURRENT_READINGS_CTE = (
    "cur AS (SELECT reading_id, sensor, ts, arrived_at, value, unit FROM ("
    "SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY arrived_at DESC, value DESC NULLS LAST) AS rn "
    "FROM readings) WHERE rn = 1), "
    "vals AS (SELECT * FROM cur WHERE value IS NOT NULL AND NOT isnan(value))"
)

STANDARDIZED_CASES_SQL = (
    f"WITH {CLEAN_CASES_CTE}, s AS (SELECT "
    + ", ".join(f"avg({x}) AS m_{x}, stddev_samp({x}) AS s_{x}" for x in _NUM)
    + " FROM c) SELECT case_id, "
    + ", ".join(
        f"CASE WHEN {x} IS NULL THEN NULL WHEN s_{x} IS NULL OR s_{x} = 0 THEN 0.0 ELSE ({x} - m_{x}) / s_{x} END AS {x}"
        for x in _NUM
    )
    + " FROM c, s"
)

NORMALIZED_CASES_SQL = (
    f"WITH {CLEAN_CASES_CTE}, s AS (SELECT "
    + ", ".join(f"min({x}) AS lo_{x}, max({x}) AS hi_{x}" for x in _NUM)
    + " FROM c) SELECT case_id, "
    + ", ".join(
        f"CASE WHEN {x} IS NULL THEN NULL WHEN hi_{x} = lo_{x} THEN 0.0 ELSE ({x} - lo_{x}) / (hi_{x} - lo_{x}) END AS {x}"
        for x in _NUM
    )
    + " FROM c, s"
)

FILLED_CASES_SQL = (
    f"WITH {CLEAN_CASES_CTE}, s AS (SELECT "
    + ", ".join(f"avg({x}) AS m_{x}" for x in _NUM)
    + " FROM c), "
    + ", ".join(
        f"mode_{x} AS (SELECT {x} AS v FROM c WHERE {x} IS NOT NULL GROUP BY {x} ORDER BY count(*) DESC, {x} LIMIT 1)"
        for x in _NOM
    )
    + " SELECT case_id, "
    + ", ".join(f"coalesce({x}, m_{x}) AS {x}" for x in _NUM)
    + ", "
    + ", ".join(f"coalesce({x}, (SELECT v FROM mode_{x})) AS {x}" for x in _NOM)
    + ", outcome FROM c, s"
)

MAJORITY_OUTCOME_SQL = (
    f"WITH {CLEAN_CASES_CTE}, k AS (SELECT outcome, count(*) AS n FROM c WHERE outcome IS NOT NULL GROUP BY outcome) "
    "SELECT (SELECT outcome FROM k ORDER BY n DESC, outcome LIMIT 1) AS majority, "
    "CAST(sum(n) AS BIGINT) AS n, max(n) / sum(n) AS accuracy FROM k"
)

CASE_POSITIONS_SQL = (
    f"WITH {CLEAN_CASES_CTE} SELECT case_id, opened_at, "
    "CAST(row_number() OVER (ORDER BY opened_at, case_id) AS BIGINT) AS row_id FROM c"
)

CASE_INDICATORS_SQL = (
    f"WITH {CLEAN_CASES_CTE}, ind AS ("
    + " UNION ALL ".join(
        f"SELECT case_id, '{col}={v}' AS indicator, CASE WHEN {col} = '{v}' THEN 1 WHEN {col} IN ({', '.join(repr(d) for d in dom)}) THEN 0 END AS value FROM c"
        for col, dom in (("housing", ["own", "rent", "free"]), ("grade", ["1", "2", "3", "4", "5"]))
        for v in dom
    )
    + " UNION ALL SELECT case_id, 'phone=yes', CASE WHEN phone = 'yes' THEN 1 WHEN phone = 'no' THEN 0 END FROM c"
    + ") SELECT case_id, indicator, CAST(value AS INTEGER) AS value FROM ind"
)

_LONG_NOMINAL = (
    "long AS ("
    + " UNION ALL ".join(f"SELECT '{x}' AS attribute, coalesce({x}, 'missing') AS value, outcome AS class FROM c WHERE outcome IS NOT NULL" for x in _NOM)
    + ")"
)

ONE_RULE_ACCURACY_SQL = (
    f"WITH {CLEAN_CASES_CTE}, {_LONG_NOMINAL}, cells AS (SELECT attribute, value, class, count(*) AS o FROM long GROUP BY ALL), "
    "best AS (SELECT attribute, value, max(o) AS m, sum(o) AS n FROM cells GROUP BY ALL), "
    "acc AS (SELECT attribute, sum(m) / sum(n) AS accuracy FROM best GROUP BY attribute) "
    "SELECT attribute, accuracy, CAST(row_number() OVER (ORDER BY accuracy DESC, attribute) AS INTEGER) AS rank FROM acc"
)

_ENTROPIES = (
    "cells AS (SELECT attribute, value, class, count(*) AS o FROM long GROUP BY ALL), "
    "n AS (SELECT attribute, sum(o) AS n FROM cells GROUP BY attribute), "
    "rs AS (SELECT attribute, value, sum(o) AS r FROM cells GROUP BY ALL), "
    "cs AS (SELECT attribute, class, sum(o) AS c FROM cells GROUP BY ALL), "
    "hj AS (SELECT cells.attribute, -sum(o / n * log2(o / n)) AS hj, sum(o * o * n / (r * c)) - any_value(n) AS chi2 "
    "FROM cells JOIN n USING (attribute) JOIN rs USING (attribute, value) JOIN cs USING (attribute, class) GROUP BY cells.attribute), "
    "ha AS (SELECT attribute, -sum(r / n * log2(r / n)) AS ha FROM rs JOIN n USING (attribute) GROUP BY attribute), "
    "hc AS (SELECT attribute, -sum(c / n * log2(c / n)) AS hc FROM cs JOIN n USING (attribute) GROUP BY attribute), "
    "m AS (SELECT * FROM hj JOIN ha USING (attribute) JOIN hc USING (attribute))"
)

INFO_GAIN_SQL = (
    f"WITH {CLEAN_CASES_CTE}, {_LONG_NOMINAL}, {_ENTROPIES}, g AS (SELECT attribute, hc + ha - hj AS gain, ha, hc FROM m) "
    "SELECT attribute, gain, CASE WHEN ha > 0 THEN gain / ha ELSE 0.0 END AS gain_ratio, "
    "CASE WHEN hc + ha > 0 THEN 2 * gain / (hc + ha) ELSE 0.0 END AS sym_uncertainty, "
    "CAST(row_number() OVER (ORDER BY gain DESC, attribute) AS INTEGER) AS rank FROM g"
)

CHI_SQUARED_SQL = (
    f"WITH {CLEAN_CASES_CTE}, {_LONG_NOMINAL}, {_ENTROPIES} "
    "SELECT attribute, greatest(chi2, 0.0) AS chi2, CAST(row_number() OVER (ORDER BY greatest(chi2, 0.0) DESC, attribute) AS INTEGER) AS rank FROM m"
)

EQUAL_WIDTH_BINS_SQL = (
    f"WITH {CLEAN_CASES_CTE}, long AS ("
    + " UNION ALL ".join(f"SELECT '{x}' AS col, {x} AS v FROM c" for x in _BIN)
    + "), r AS (SELECT col, min(v) AS lo, max(v) AS hi FROM long GROUP BY col), "
    "b AS (SELECT col, v, lo, hi, CASE WHEN v IS NULL THEN NULL WHEN hi = lo THEN 1 "
    "ELSE least(greatest(CAST(ceil((v - lo) / ((hi - lo) / 10.0)) AS INTEGER), 1), 10) END AS bin FROM long JOIN r USING (col)) "
    'SELECT col AS "column", bin, CASE WHEN bin IS NULL THEN NULL WHEN hi = lo THEN lo ELSE lo + (bin - 1) * ((hi - lo) / 10.0) END AS lower, '
    "CASE WHEN bin IS NULL THEN NULL WHEN bin = 10 OR hi = lo THEN hi ELSE lo + bin * ((hi - lo) / 10.0) END AS upper, "
    "CAST(count(*) AS BIGINT) AS n FROM b GROUP BY col, bin, lo, hi"
)

SENSOR_HISTOGRAM_SQL = (
    f"WITH {CURRENT_READINGS_CTE}, r AS (SELECT sensor, min(value) AS lo, max(value) AS hi, count(*) AS tot FROM vals GROUP BY sensor), "
    "b AS (SELECT sensor, lo, hi, tot, CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((value - lo) / ((hi - lo) / 100.0)) AS INTEGER) + 1, 100) END AS bin "
    "FROM vals JOIN r USING (sensor)) "
    "SELECT sensor, bin, lo + (bin - 1) * ((hi - lo) / 100.0) AS lower, "
    "CASE WHEN bin = 100 THEN hi ELSE lo + bin * ((hi - lo) / 100.0) END AS upper, CAST(count(*) AS BIGINT) AS n, "
    "CASE WHEN (hi - lo) / 100.0 > 0 THEN count(*) / (tot * ((hi - lo) / 100.0)) END AS density FROM b GROUP BY sensor, bin, lo, hi, tot"
)

SENSOR_NORMAL_SQL = (
    f"WITH {CURRENT_READINGS_CTE}, p AS (SELECT sensor, avg(value) AS mu, greatest(stddev_pop(value), 1e-6) AS sigma FROM vals GROUP BY sensor) "
    "SELECT reading_id, sensor, mu, sigma, -0.5 * ln(2 * pi()) - ln(sigma) - ((value - mu) / sigma) ^ 2 / 2 AS log_density FROM vals JOIN p USING (sensor)"
)

SENSOR_LAG_SQL = (
    f"WITH {CURRENT_READINGS_CTE}, x AS (SELECT reading_id, sensor, ts, {_nan('value')} AS value FROM cur), "
    "l AS (SELECT *, lag(value) OVER w AS previous_value, lag(ts) OVER w AS pts FROM x WINDOW w AS (PARTITION BY sensor ORDER BY ts, reading_id)) "
    "SELECT reading_id, sensor, ts, value, previous_value, value - previous_value AS delta, "
    "(epoch_us(ts) - epoch_us(pts)) / 1e6 AS gap_seconds FROM l"
)

SENSOR_IQR_FLAGS_SQL = (
    f"WITH {CURRENT_READINGS_CTE}, q AS (SELECT sensor, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM vals GROUP BY sensor) "
    "SELECT reading_id, sensor, value, CASE WHEN value < q1 - 6 * (q3 - q1) OR value > q3 + 6 * (q3 - q1) THEN 'extreme' "
    "WHEN value < q1 - 3 * (q3 - q1) OR value > q3 + 3 * (q3 - q1) THEN 'outlier' ELSE 'normal' END AS kind FROM vals JOIN q USING (sensor)"
)

BASKET_SUMMARY_SQL = (
    "SELECT basket_id, any_value(shopper_id) AS shopper_id, CAST(count(*) AS BIGINT) AS lines, "
    f"CAST(count(DISTINCT {_clean('item')}) AS BIGINT) AS distinct_items, CAST(sum(qty) AS BIGINT) AS total_qty, "
    "min(price) AS min_price, max(price) AS max_price, avg(price) AS mean_price, "
    "CASE WHEN count(price) = 1 THEN 0.0 WHEN count(price) > 1 THEN stddev_samp(price) END AS sd_price, "
    "sum(CASE WHEN qty IS NOT NULL AND price IS NOT NULL THEN qty * price END) AS spend FROM baskets GROUP BY basket_id"
)

FREQUENT_ITEMS_DROPPED_SQL = (
    f"WITH b AS (SELECT line_id, item, {_clean('item')} AS k FROM baskets), "
    "top AS (SELECT k FROM b WHERE k IS NOT NULL GROUP BY k ORDER BY count(*) DESC, k LIMIT 20) "
    "SELECT line_id, item FROM b WHERE k IS NULL OR k NOT IN (SELECT k FROM top)"
)

MODEL_CONFUSION_SQL = (
    "WITH p AS (SELECT * FROM predictions WHERE actual IS NOT NULL), "
    "u AS (SELECT model, count(*) FILTER (WHERE predicted IS NULL) AS unclassified FROM p GROUP BY model), "
    "k AS (SELECT * FROM p WHERE predicted IS NOT NULL), "
    "cls AS (SELECT unnest(['good', 'bad']) AS class_value), "
    "per AS (SELECT u.model, class_value, "
    "count(*) FILTER (WHERE actual = class_value AND predicted = class_value) AS tp, "
    "count(*) FILTER (WHERE actual <> class_value AND predicted = class_value) AS fp, "
    "count(*) FILTER (WHERE actual = class_value AND predicted <> class_value) AS fn, "
    "count(*) FILTER (WHERE actual <> class_value AND predicted <> class_value) AS tn FROM u CROSS JOIN cls LEFT JOIN k ON k.model = u.model GROUP BY u.model, class_value), "
    "acc AS (SELECT model, count(*) AS n, count(*) FILTER (WHERE actual = predicted) AS c FROM k GROUP BY model), "
    "ma AS (SELECT model, actual AS v, count(*) AS a FROM k GROUP BY ALL), mp AS (SELECT model, predicted AS v, count(*) AS q FROM k GROUP BY ALL), "
    "pe AS (SELECT ma.model, sum(a * q / (n * n)) AS pe FROM ma JOIN mp USING (model, v) JOIN acc USING (model) GROUP BY ma.model), "
    "m AS (SELECT model, c / n AS accuracy, CASE WHEN coalesce(pe, 0) <> 1 THEN (c / n - coalesce(pe, 0)) / (1 - coalesce(pe, 0)) END AS kappa "
    "FROM acc LEFT JOIN pe USING (model)) "
    "SELECT model, class_value, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn, "
    "CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall, "
    "CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) END AS f_measure, CASE WHEN fp + tn > 0 THEN fp / (fp + tn) END AS fp_rate, "
    "accuracy, kappa, CAST(unclassified AS BIGINT) AS unclassified FROM per LEFT JOIN m USING (model) JOIN u USING (model)"
)

BEST_F_THRESHOLD_SQL = (
    "WITH p AS (SELECT model, score, actual = 'bad' AS pos FROM predictions WHERE score IS NOT NULL AND actual IS NOT NULL), "
    "s AS (SELECT model, score, count(*) FILTER (WHERE pos) AS np, count(*) FILTER (WHERE NOT pos) AS nn FROM p GROUP BY ALL), "
    "c AS (SELECT model, score, sum(np) OVER w AS tp, sum(nn) OVER w AS fp, sum(np) OVER (PARTITION BY model) AS P "
    "FROM s WINDOW w AS (PARTITION BY model ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)), "
    "f AS (SELECT *, 2 * tp / (tp + fp + P) AS f FROM c) "
    "SELECT model, arg_max(score, (f, score)) AS threshold, max(f) AS f_measure, "
    "arg_max(tp / (tp + fp), (f, score)) AS precision, arg_max(tp / P, (f, score)) AS recall FROM f GROUP BY model"
)

MARGIN_DISTRIBUTION_SQL = (
    "WITH p AS (SELECT model, CASE WHEN actual = 'good' THEN probs[1] - probs[2] ELSE probs[2] - probs[1] END AS margin "
    "FROM predictions WHERE probs IS NOT NULL AND actual IS NOT NULL), "
    "s AS (SELECT model, margin, count(*) AS n FROM p GROUP BY ALL) "
    "SELECT model, margin, CAST(sum(n) OVER w AS BIGINT) AS n_at_or_below, sum(n) OVER w / sum(n) OVER (PARTITION BY model) AS share "
    "FROM s WINDOW w AS (PARTITION BY model ORDER BY margin ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
)

LEAST_COST_DECISIONS_SQL = (
    "WITH cc AS (SELECT * FROM cost_cells), "
    "p AS (SELECT pred_id, actual, probs[1] AS pg, probs[2] AS pb FROM predictions WHERE probs IS NOT NULL), "
    "e AS (SELECT pred_id, actual, "
    "pg * (SELECT cost FROM cc WHERE actual = 'good' AND predicted = 'good') + pb * (SELECT cost FROM cc WHERE actual = 'bad' AND predicted = 'good') AS cost_good, "
    "pg * (SELECT cost FROM cc WHERE actual = 'good' AND predicted = 'bad') + pb * (SELECT cost FROM cc WHERE actual = 'bad' AND predicted = 'bad') AS cost_bad FROM p), "
    "d AS (SELECT *, CASE WHEN cost_bad < cost_good THEN 'bad' ELSE 'good' END AS decision FROM e) "
    "SELECT pred_id, cost_good, cost_bad, decision, (SELECT cost FROM cc WHERE cc.actual = d.actual AND cc.predicted = d.decision) AS realised FROM d"
)

MEAN_VOTE_SQL = (
    "WITH l AS (SELECT case_id, model, arg_max(probs[2], (scored_at, pred_id)) AS pb FROM predictions WHERE probs IS NOT NULL GROUP BY ALL) "
    "SELECT case_id, CAST(count(*) AS INTEGER) AS models, avg(pb) AS p_bad, "
    "CASE WHEN avg(pb) > 0.5 THEN 'bad' WHEN avg(pb) < 0.5 THEN 'good' ELSE 'tie' END AS predicted FROM l GROUP BY case_id"
)

DOSE_GRID_BEST_SQL = (
    "WITH d AS (SELECT study, dose, count(*) AS n, sum(response) AS s FROM doses WHERE dose IS NOT NULL AND response IS NOT NULL GROUP BY ALL), "
    "g AS (SELECT -3 + 0.25 * i AS b0, -3 + 0.25 * j AS b1 FROM range(25) t(i), range(37) u(j)), "
    "l AS (SELECT study, b0, b1, sum(s * (b0 + b1 * dose) - n * (greatest(b0 + b1 * dose, 0) + ln(1 + exp(-abs(b0 + b1 * dose))))) AS ll FROM d, g GROUP BY ALL) "
    "SELECT study, arg_max(b0, (ll, -b0, -b1)) AS b0, arg_max(b1, (ll, -b0, -b1)) AS b1, max(ll) AS log_likelihood FROM l GROUP BY study"
)
