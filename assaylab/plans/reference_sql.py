"""Reference SQL for the exact cohort queries, for DuckDB over the raw tables.

Each constant states in plain SQL what one job returns; the tests run it on
DuckDB views named after the tables and compare with the Spark job.  They
are written for clarity, not speed: several expand every pair of rows.
"""

from __future__ import annotations

# Shared stages: distinct rows, the catalogue filter, the replicate average,
# labels, the inner join and the strict 15% rule (compared exactly).
COHORT_STAGES = """
WITH d AS (SELECT DISTINCT * FROM measurements),
cat AS (SELECT DISTINCT probe_id FROM probes WHERE probe_id IS NOT NULL),
clean AS (
  SELECT * FROM d
  WHERE probe_id IN (SELECT probe_id FROM cat) AND (value IS NULL OR NOT isnan(value))
),
mat AS (
  SELECT sample_id, probe_id, avg(value) AS value, count(value) AS n_runs
  FROM clean GROUP BY sample_id, probe_id
),
meta AS (
  SELECT sample_id,
         CASE lower(response_status) WHEN 'responder' THEN 1 WHEN 'non_responder' THEN 0 END AS y,
         CASE WHEN das28 = -9 THEN NULL ELSE das28 END AS das,
         gender
  FROM sample_meta
),
joined AS (
  SELECT * FROM meta WHERE sample_id IN (SELECT sample_id FROM mat WHERE value IS NOT NULL)
),
rule AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE y IS NULL AND das IS NULL) AS m FROM joined
),
kept AS (
  SELECT j.* FROM joined j, rule
  WHERE NOT (rule.m * 100 < 15 * rule.n AND j.y IS NULL AND j.das IS NULL)
),
kv AS (
  SELECT mat.* FROM mat WHERE sample_id IN (SELECT sample_id FROM kept)
),
pstats AS (
  SELECT probe_id, count(value) AS n, avg(value) AS mean, stddev_pop(value) AS std_pop
  FROM kv WHERE value IS NOT NULL GROUP BY probe_id
),
z AS (
  SELECT kv.sample_id, kv.probe_id,
         CASE WHEN kv.value IS NULL THEN NULL WHEN s.std_pop = 0 THEN 0.0
              ELSE (kv.value - s.mean) / s.std_pop END AS z
  FROM kv LEFT JOIN pstats s USING (probe_id)
),
lab AS (
  SELECT kv.probe_id, kv.sample_id, kv.value AS x, k.y::DOUBLE AS y
  FROM kv JOIN kept k USING (sample_id)
  WHERE k.y IS NOT NULL AND kv.value IS NOT NULL
),
ranked AS (
  SELECT probe_id, sample_id, x, y,
         (rank() OVER (PARTITION BY probe_id ORDER BY x)
          + (count(*) OVER (PARTITION BY probe_id, x) - 1) / 2.0) AS rx
  FROM lab
)
"""

INGEST_MEASUREMENTS_SQL = COHORT_STAGES + "SELECT * FROM clean"

MEASUREMENT_QUARANTINE_SQL = COHORT_STAGES + """
SELECT d.*, CASE WHEN d.probe_id NOT IN (SELECT probe_id FROM cat) THEN 'unknown_probe'
                 ELSE 'nan_value' END AS reason
FROM d
WHERE d.probe_id NOT IN (SELECT probe_id FROM cat) OR isnan(d.value)
"""

DELIVERY_AUDIT_SQL = COHORT_STAGES + """
, raw AS (SELECT run_id, count(*) AS n_rows FROM measurements GROUP BY run_id),
dist AS (
  SELECT run_id, count(*) AS n_distinct,
         count(*) FILTER (WHERE probe_id NOT IN (SELECT probe_id FROM cat)) AS n_unknown_probe,
         count(*) FILTER (WHERE isnan(value)) AS n_nan,
         count(*) FILTER (WHERE value IS NULL) AS n_null
  FROM d GROUP BY run_id
),
blocks AS (
  SELECT d.run_id, d.sample_id, max(d.loaded_at) AS block_loaded
  FROM d GROUP BY d.run_id, d.sample_id
),
bstats AS (
  SELECT b.run_id, count(*) AS n_samples,
         count(*) FILTER (WHERE b.sample_id NOT IN (SELECT sample_id FROM sample_meta)) AS n_unmatched,
         count(*) FILTER (WHERE b.block_loaded > r.loaded_at + INTERVAL 7 DAY) AS n_late,
         bool_or(r.run_id IS NOT NULL) AS in_runs
  FROM blocks b LEFT JOIN assay_runs r ON r.run_id = b.run_id
  GROUP BY b.run_id
)
SELECT raw.run_id, raw.n_rows, raw.n_rows - dist.n_distinct AS n_repeats, dist.n_unknown_probe,
       dist.n_nan, dist.n_null, bstats.n_samples, bstats.n_unmatched, bstats.n_late, bstats.in_runs
FROM raw JOIN dist USING (run_id) JOIN bstats USING (run_id)
"""

# Medians of the pooled reference sample: per probe over all chips, then per chip over the differences.
CHIP_CORRECTED_VALUES_SQL = COHORT_STAGES + """
, cv AS (SELECT DISTINCT sample_id, run_id, probe_id, value FROM clean WHERE value IS NOT NULL),
usual AS (SELECT probe_id, median(value) AS u FROM cv WHERE sample_id = 100000001 GROUP BY probe_id),
chip AS (
  SELECT run_id, median(value - u) AS shift FROM cv JOIN usual USING (probe_id) WHERE sample_id = 100000001 GROUP BY run_id
)
SELECT cv.*, shift, value - shift AS corrected FROM cv LEFT JOIN chip USING (run_id)
"""

SAMPLE_OUTLIERS_SQL = COHORT_STAGES + """
, far AS (
  SELECT sample_id, count(*) AS n_values, avg(z * z) AS distance, first(probe_id ORDER BY abs(z) DESC, probe_id) AS top_probe
  FROM z WHERE z IS NOT NULL GROUP BY sample_id
),
box AS (SELECT quantile_cont(distance, 0.25) AS q1, quantile_cont(distance, 0.75) AS q3 FROM far)
SELECT sample_id, n_values, distance, distance > q3 + 1.5 * (q3 - q1) AS is_outlier, top_probe FROM far, box
"""

COEXPRESSION_PARTNERS_SQL = COHORT_STAGES + """
, v AS (SELECT sample_id, probe_id, value FROM kv WHERE value IS NOT NULL),
chosen AS (SELECT DISTINCT probe_id FROM probe_panels WHERE panel_name = 'response_top10' AND probe_id IN (SELECT probe_id FROM cat)),
pair AS (
  SELECT a.probe_id, b.probe_id AS partner_id, count(*) AS n, covar_pop(a.value, b.value) AS c, var_pop(a.value) AS va, var_pop(b.value) AS vb
  FROM v a JOIN v b USING (sample_id)
  WHERE a.probe_id IN (SELECT probe_id FROM chosen) AND a.probe_id <> b.probe_id
  GROUP BY ALL HAVING count(*) >= 3 AND min(a.value) < max(a.value) AND min(b.value) < max(b.value)
),
placed AS (
  SELECT probe_id, partner_id, n, c / sqrt(va * vb) AS r,
         row_number() OVER (PARTITION BY probe_id ORDER BY abs(c / sqrt(va * vb)) DESC, partner_id) AS rank
  FROM pair
)
SELECT placed.*, (SELECT min(gene_symbol) FROM probes WHERE probe_id = partner_id) AS gene_symbol FROM placed WHERE rank <= 10
"""

SAMPLE_PROBE_MATRIX_SQL = COHORT_STAGES + "SELECT sample_id, probe_id, value, n_runs FROM mat"

# Each chip of a multi-chip sample against the leave-one-out mean of its other chips.
REPLICATE_CONCORDANCE_SQL = COHORT_STAGES + """
, rv AS (SELECT sample_id, run_id, probe_id, value FROM clean WHERE value IS NOT NULL),
multi AS (SELECT sample_id FROM rv GROUP BY sample_id HAVING count(DISTINCT run_id) >= 2),
ps AS (
  SELECT sample_id, probe_id, sum(value) AS s, count(*) AS c
  FROM rv WHERE sample_id IN (SELECT sample_id FROM multi) GROUP BY sample_id, probe_id
),
xo AS (
  SELECT rv.sample_id, rv.run_id, rv.value AS x, (ps.s - rv.value) / (ps.c - 1) AS o
  FROM rv JOIN ps USING (sample_id, probe_id) WHERE ps.c >= 2
),
g AS (
  SELECT sample_id, run_id, count(*) AS n_probes, covar_pop(x, o) AS cxo,
         var_pop(x) AS vx, var_pop(o) AS vo
  FROM xo GROUP BY sample_id, run_id
),
rr AS (
  SELECT sample_id, run_id, n_probes,
         CASE WHEN n_probes >= 2 AND vx > 0 AND vo > 0
              THEN greatest(-1.0, least(1.0, cxo / sqrt(vx * vo))) END AS r
  FROM g
)
SELECT sample_id, run_id, n_probes, r, (r IS NULL OR r < 0.9) AS discordant FROM rr
"""

# Per chip: mean shift of housekeeping-probe chip medians against their cohort medians.
RUN_DRIFT_SQL = COHORT_STAGES + """
, hk AS (SELECT DISTINCT probe_id FROM probe_panels WHERE panel_name = 'housekeeping'),
chip AS (
  SELECT run_id, probe_id, median(value) AS chip_median FROM clean
  WHERE value IS NOT NULL AND probe_id IN (SELECT probe_id FROM hk) GROUP BY run_id, probe_id
),
co AS (SELECT probe_id, median(chip_median) AS cohort_median FROM chip GROUP BY probe_id),
sh AS (
  SELECT run_id, count(*) AS n_probes, avg(chip_median - cohort_median) AS shift
  FROM chip JOIN co USING (probe_id) GROUP BY run_id
),
runs AS (SELECT run_id, any_value(lower(trim(lab))) AS lab, any_value(platform) AS platform
         FROM assay_runs GROUP BY run_id)
SELECT sh.run_id, runs.lab, runs.platform, sh.n_probes, sh.shift, abs(sh.shift) > 0.5 AS drifted
FROM sh LEFT JOIN runs USING (run_id)
"""

GENDER_DICTIONARY_SQL = """
WITH g AS (SELECT gender, count(*) AS n_samples FROM sample_meta GROUP BY gender)
SELECT gender,
       (CASE WHEN gender IS NULL THEN (SELECT count(*) FROM g WHERE gender IS NOT NULL)
             ELSE (SELECT count(*) FROM g g2 WHERE g2.gender < g.gender) END)::INTEGER AS code,
       n_samples
FROM g
"""

PREPROCESS_METADATA_SQL = """
WITH dict AS (""" + GENDER_DICTIONARY_SQL + """)
SELECT s.sample_id,
       (CASE lower(s.response_status) WHEN 'responder' THEN 1 WHEN 'non_responder' THEN 0 END)::INTEGER AS y,
       CASE WHEN s.das28 = -9 THEN NULL ELSE s.das28 END AS das,
       dict.code AS gender_code
FROM sample_meta s LEFT JOIN dict ON s.gender IS NOT DISTINCT FROM dict.gender
"""

UPSERT_LABELS_SQL = """
WITH u AS (
  SELECT DISTINCT * FROM label_updates WHERE sample_id IN (SELECT sample_id FROM sample_meta)
),
last_status AS (
  SELECT sample_id, arg_max(response_status, (assessed_at, received_at, update_id)) AS st
  FROM u WHERE response_status IS NOT NULL GROUP BY sample_id
),
last_das AS (
  SELECT sample_id, arg_max(das28, (assessed_at, received_at, update_id)) AS dv
  FROM u WHERE das28 IS NOT NULL GROUP BY sample_id
),
last_any AS (
  SELECT sample_id, arg_max(update_id, (assessed_at, received_at, update_id)) AS last_update_id
  FROM u WHERE response_status IS NOT NULL OR das28 IS NOT NULL GROUP BY sample_id
),
cnt AS (SELECT sample_id, count(DISTINCT update_id) AS n_updates FROM u GROUP BY sample_id),
cur AS (
  SELECT s.sample_id, coalesce(ls.st, s.response_status) AS response_status,
         coalesce(ld.dv, s.das28) AS das28, la.last_update_id, coalesce(c.n_updates, 0) AS n_updates
  FROM sample_meta s LEFT JOIN last_status ls USING (sample_id) LEFT JOIN last_das ld USING (sample_id)
  LEFT JOIN last_any la USING (sample_id) LEFT JOIN cnt c USING (sample_id)
)
SELECT sample_id, response_status,
       (CASE lower(response_status) WHEN 'responder' THEN 1 WHEN 'non_responder' THEN 0 END)::INTEGER AS y,
       CASE WHEN das28 = -9 THEN NULL ELSE das28 END AS das, last_update_id, n_updates
FROM cur
"""

FEATURE_CATALOGUE_SQL = """
WITH p AS (SELECT DISTINCT probe_id, is_control FROM probes),
n AS (SELECT count(*) AS c FROM p)
SELECT probe_id AS feature, (row_number() OVER (ORDER BY probe_id))::INTEGER AS position,
       CASE WHEN is_control THEN 'control' ELSE 'probe' END AS kind
FROM p
UNION ALL SELECT 'das', (SELECT c FROM n)::INTEGER + 1, 'covariate'
UNION ALL SELECT 'gender', (SELECT c FROM n)::INTEGER + 2, 'covariate'
"""

JOIN_METADATA_SQL = COHORT_STAGES + """
, runs AS (
  SELECT sample_id, count(DISTINCT run_id) AS n_runs FROM clean WHERE value IS NOT NULL GROUP BY sample_id
),
vals AS (SELECT sample_id, count(*) AS n_values FROM mat WHERE value IS NOT NULL GROUP BY sample_id)
SELECT j.sample_id, runs.n_runs, vals.n_values, j.y::INTEGER AS y, j.das
FROM joined j JOIN runs USING (sample_id) JOIN vals USING (sample_id)
"""

DROP_UNRELIABLE_SAMPLES_SQL = COHORT_STAGES + """
SELECT sample_id, y::INTEGER AS y, das, (SELECT m * 100 < 15 * n FROM rule) AS removed FROM kept
"""

ZSCORE_FEATURES_SQL = COHORT_STAGES + "SELECT sample_id, probe_id, z FROM z"

ZSCORE_COVARIATE_SQL = COHORT_STAGES + """
, ds AS (SELECT count(das) AS n, avg(das) AS mean, stddev_samp(das) AS sd FROM kept)
SELECT sample_id, das,
       CASE WHEN ds.n < 2 OR ds.sd = 0 THEN NULL ELSE (das - ds.mean) / ds.sd END AS das_z
FROM kept, ds
"""

SCALER_FIT_SQL = COHORT_STAGES + """
SELECT probe_id, n, mean, std_pop FROM pstats
UNION ALL
SELECT 'das', count(das), avg(das), CASE WHEN count(das) < 2 THEN NULL ELSE stddev_samp(das) END FROM kept
"""

ZSCORE_SELECTED_SQL = COHORT_STAGES + """
SELECT sample_id, probe_id, z FROM z
WHERE probe_id IN (SELECT probe_id FROM probe_panels WHERE panel_name = 'response_top10')
"""

PANEL_COVERAGE_SQL = COHORT_STAGES + """
, measured AS (
  SELECT probe_id, count(DISTINCT sample_id) AS n_samples FROM d
  WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY probe_id
)
SELECT p.panel_id, p.position, p.panel_name, p.probe_id,
       p.probe_id IN (SELECT probe_id FROM cat) AS in_catalogue,
       EXISTS (SELECT 1 FROM probe_panels q WHERE q.panel_id = p.panel_id AND q.probe_id = p.probe_id
               AND q.position < p.position) AS repeated,
       coalesce(m.n_samples, 0) AS n_samples
FROM (SELECT DISTINCT * FROM probe_panels) p LEFT JOIN measured m USING (probe_id)
"""

PROJECT_FEATURES_SQL = COHORT_STAGES + """
, feats AS (
  SELECT probe_id, (row_number() OVER (ORDER BY min(position)))::INTEGER AS feature_pos
  FROM probe_panels WHERE panel_name = 'response_top10' GROUP BY probe_id
)
SELECT k.sample_id, f.feature_pos, f.probe_id, mat.value, k.y::INTEGER AS y
FROM kept k CROSS JOIN feats f
LEFT JOIN mat ON mat.sample_id = k.sample_id AND mat.probe_id = f.probe_id
"""

CORR_PEARSON_SQL = COHORT_STAGES + """
SELECT probe_id, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0
            THEN covar_pop(x, y) / sqrt(var_pop(x) * var_pop(y)) END AS r
FROM lab GROUP BY probe_id
"""

CORR_SPEARMAN_SQL = COHORT_STAGES + """
, yr AS (
  SELECT probe_id, sample_id, rx,
         rank() OVER (PARTITION BY probe_id ORDER BY y)
           + (count(*) OVER (PARTITION BY probe_id, y) - 1) / 2.0 AS ry
  FROM ranked
)
SELECT probe_id, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(rx) > 0 AND var_pop(ry) > 0
            THEN covar_pop(rx, ry) / sqrt(var_pop(rx) * var_pop(ry)) END AS r
FROM yr GROUP BY probe_id
"""

CORR_KENDALL_SQL = COHORT_STAGES + """
, pairs AS (
  SELECT a.probe_id, sign(a.x - b.x) * sign(a.y - b.y) AS s,
         (a.x = b.x)::INTEGER AS tx, (a.y = b.y)::INTEGER AS ty
  FROM lab a JOIN lab b ON a.probe_id = b.probe_id AND a.sample_id < b.sample_id
),
agg AS (
  SELECT probe_id, sum(s) AS nc_nd, count(*) AS n0, sum(tx) AS n1, sum(ty) AS n2 FROM pairs GROUP BY probe_id
),
cnt AS (SELECT probe_id, count(*) AS n FROM lab GROUP BY probe_id)
SELECT cnt.probe_id, cnt.n,
       CASE WHEN cnt.n >= 2 AND (agg.n0 - agg.n1) > 0 AND (agg.n0 - agg.n2) > 0
            THEN agg.nc_nd / sqrt((agg.n0 - agg.n1)::DOUBLE * (agg.n0 - agg.n2)) END AS r
FROM cnt LEFT JOIN agg USING (probe_id)
"""

ANOVA_F_SQL = COHORT_STAGES + """
, g AS (SELECT probe_id, y, count(*) AS ng, avg(x) AS mg, var_pop(x) AS vg FROM lab GROUP BY probe_id, y),
t AS (SELECT probe_id, count(*) AS n, avg(x) AS m FROM lab GROUP BY probe_id),
s AS (
  SELECT t.probe_id, t.n, count(*) AS k, sum(g.ng * (g.mg - t.m) * (g.mg - t.m)) AS ssb,
         sum(g.ng * g.vg) AS ssw
  FROM t JOIN g USING (probe_id) GROUP BY t.probe_id, t.n
)
SELECT probe_id, n,
       CASE WHEN k >= 2 AND n > k AND ssw > 0 THEN (ssb / (k - 1)) / (ssw / (n - k)) END AS f_score
FROM s
"""

PROBE_ROC_AUC_SQL = COHORT_STAGES + """
, pairs AS (
  SELECT p.probe_id, CASE WHEN p.x > q.x THEN 1.0 WHEN p.x = q.x THEN 0.5 ELSE 0.0 END AS w
  FROM lab p JOIN lab q ON p.probe_id = q.probe_id AND p.y = 1 AND q.y = 0
),
cls AS (
  SELECT probe_id, count(*) FILTER (WHERE y = 1) AS n_pos, count(*) FILTER (WHERE y = 0) AS n_neg
  FROM lab GROUP BY probe_id
)
SELECT cls.probe_id, cls.n_pos, cls.n_neg,
       CASE WHEN cls.n_pos > 0 AND cls.n_neg > 0
            THEN (SELECT sum(w) FROM pairs WHERE pairs.probe_id = cls.probe_id) / (cls.n_pos * cls.n_neg) END AS auc
FROM cls
"""

TOP_CORRELATIONS_SQL = CORR_SPEARMAN_SQL.replace("SELECT probe_id, count(*) AS n,\n       CASE", ", sp AS (SELECT probe_id, count(*) AS n,\n       CASE", 1) + """
)
SELECT direction, rank::INTEGER AS rank, probe_id, r FROM (
  SELECT CASE WHEN r > 0 THEN 'positive' ELSE 'negative' END AS direction,
         row_number() OVER (PARTITION BY r > 0 ORDER BY abs(r) DESC, probe_id) AS rank, probe_id, r
  FROM sp WHERE r IS NOT NULL AND r <> 0
) WHERE rank <= 10
"""

FEATURE_CORR_MATRIX_SQL = COHORT_STAGES + """
, cands AS (
  SELECT DISTINCT probe_id FROM probe_panels
  WHERE panel_name = 'response_signature_v2' AND probe_id IN (SELECT probe_id FROM cat)
),
cl AS (SELECT * FROM lab WHERE probe_id IN (SELECT probe_id FROM cands)),
pairs AS (
  SELECT a.probe_id AS probe_a, b.probe_id AS probe_b, a.x AS xa, b.x AS xb
  FROM cl a JOIN cl b ON a.sample_id = b.sample_id AND a.probe_id < b.probe_id
),
st AS (
  SELECT probe_a, probe_b, count(*) AS n, covar_pop(xa, xb) AS c, var_pop(xa) AS va, var_pop(xb) AS vb,
         min(xa) = max(xa) AS ca, min(xb) = max(xb) AS cb
  FROM pairs GROUP BY probe_a, probe_b
)
SELECT a.probe_id AS probe_a, b.probe_id AS probe_b, coalesce(st.n, 0) AS n,
       CASE WHEN st.n >= 2 AND NOT st.ca AND NOT st.cb THEN least(abs(st.c / sqrt(st.va * st.vb)), 1.0) END AS abs_r
FROM cands a JOIN cands b ON a.probe_id < b.probe_id
LEFT JOIN st ON st.probe_a = a.probe_id AND st.probe_b = b.probe_id
"""

RESPONSE_CROSSTAB_SQL = COHORT_STAGES + """
, ys AS (SELECT DISTINCT y FROM kept), gs AS (SELECT DISTINCT gender FROM kept)
SELECT ys.y::INTEGER AS y, gs.gender,
       (SELECT count(*) FROM kept k WHERE k.y IS NOT DISTINCT FROM ys.y
                                      AND k.gender IS NOT DISTINCT FROM gs.gender) AS n
FROM ys CROSS JOIN gs
"""

DAS_BOX_STATS_SQL = COHORT_STAGES + """
, v AS (SELECT y, das FROM kept WHERE das IS NOT NULL),
q AS (
  SELECT y, count(*) AS n, quantile_cont(das, 0.25) AS q1, quantile_cont(das, 0.5) AS median,
         quantile_cont(das, 0.75) AS q3
  FROM v GROUP BY y
)
SELECT q.y::INTEGER AS y, q.n, q.q1, q.median, q.q3,
       (SELECT min(das) FROM v WHERE v.y IS NOT DISTINCT FROM q.y AND das >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       (SELECT max(das) FROM v WHERE v.y IS NOT DISTINCT FROM q.y AND das <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
       (SELECT count(*) FROM v WHERE v.y IS NOT DISTINCT FROM q.y
          AND (das < q.q1 - 1.5 * (q.q3 - q.q1) OR das > q.q3 + 1.5 * (q.q3 - q.q1))) AS n_outliers
FROM q
"""

PROBE_HISTOGRAM_SQL = COHORT_STAGES + """
, pr AS (SELECT probe_id FROM probe_panels WHERE panel_name = 'response_top10' AND position = 1),
v AS (
  SELECT value FROM d WHERE probe_id = (SELECT probe_id FROM pr)
    AND probe_id IN (SELECT probe_id FROM cat) AND value IS NOT NULL AND NOT isnan(value)
),
r AS (SELECT min(value) AS lo, max(value) AS hi, (max(value) - min(value)) / 30.0 AS w FROM v),
b AS (
  SELECT CASE WHEN r.w = 0 THEN 1 ELSE least(floor((v.value - r.lo) / r.w)::INTEGER + 1, 30) END AS bin
  FROM v, r
)
SELECT g.bin::INTEGER AS bin, r.lo + (g.bin - 1) * r.w AS lower, r.lo + g.bin * r.w AS upper,
       (SELECT count(*) FROM b WHERE b.bin = g.bin) AS n
FROM range(1, 31) g(bin), r
"""

RANKED_VALUE_PROFILE_SQL = TOP_CORRELATIONS_SQL.replace(
    "SELECT direction, rank::INTEGER AS rank, probe_id, r FROM (",
    ", top AS (SELECT probe_id FROM (", 1) + """
)
SELECT z.probe_id, (row_number() OVER (PARTITION BY z.probe_id ORDER BY z.z, z.sample_id) - 1)::INTEGER AS position,
       z.sample_id, z.z, k.y::INTEGER AS y
FROM z JOIN kept k USING (sample_id)
WHERE z.z IS NOT NULL AND z.probe_id IN (SELECT probe_id FROM top)
"""

PROBE_CONFUSION_MATRIX_SQL = COHORT_STAGES + """
, rows AS (
  SELECT z.probe_id, k.y, (z.z > 0)::INTEGER AS pred
  FROM z JOIN kept k USING (sample_id)
  WHERE k.y IS NOT NULL AND z.z IS NOT NULL
    AND z.probe_id IN (SELECT probe_id FROM probe_panels WHERE panel_name = 'response_top10')
)
SELECT probe_id,
       count(*) FILTER (WHERE y = 0 AND pred = 0) AS tn, count(*) FILTER (WHERE y = 0 AND pred = 1) AS fp,
       count(*) FILTER (WHERE y = 1 AND pred = 0) AS fn, count(*) FILTER (WHERE y = 1 AND pred = 1) AS tp
FROM rows GROUP BY probe_id
"""

PROBE_CLASSIFICATION_RATES_SQL = """
WITH cm AS (""" + PROBE_CONFUSION_MATRIX_SQL + """)
SELECT probe_id,
       CASE WHEN tp + tn + fp + fn = 0 THEN 0.0 ELSE (tp + tn) / (tp + tn + fp + fn) END AS accuracy,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS sensitivity,
       CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS specificity,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall
FROM cm
"""

NEIGHBOUR_STAGES = COHORT_STAGES + """
, tv AS (
  SELECT kv.sample_id, kv.probe_id, kv.value FROM kv JOIN kept k USING (sample_id)
  WHERE k.y IS NULL AND kv.value IS NOT NULL
),
dv AS (
  SELECT kv.sample_id, kv.probe_id, kv.value FROM kv JOIN kept k USING (sample_id)
  WHERE k.y IS NOT NULL AND kv.value IS NOT NULL
),
pr AS (
  SELECT t.sample_id AS tid, d.sample_id AS did, sum(t.value * d.value) AS dot,
         sum(t.value * t.value) AS nt, sum(d.value * d.value) AS nd,
         sum((t.value - d.value) * (t.value - d.value)) AS ssq, count(*) AS cnt
  FROM tv t JOIN dv d USING (probe_id) GROUP BY t.sample_id, d.sample_id
),
pm AS (
  SELECT tid, did, CASE WHEN nt > 0 AND nd > 0 THEN dot / sqrt(nt * nd) ELSE 0 END AS cos,
         ssq / cnt AS mse, sqrt(ssq) AS dist
  FROM pr
),
best AS (
  SELECT tid AS sample_id,
         arg_min(did, (-cos, did)) AS nearest_cos, max(cos) AS cos_sim,
         arg_min(did, (mse, did)) AS nearest_mse, min(mse) AS mse,
         arg_min(did, (dist, did)) AS nearest_euclid
  FROM pm GROUP BY tid
),
report AS (
  SELECT *, nearest_cos = nearest_mse AND nearest_mse = nearest_euclid AS agree,
         CASE WHEN mse < 0.15 THEN 'low' WHEN mse < 0.25 THEN 'high' ELSE 'none' END AS tier
  FROM best
),
variants AS (
  SELECT sample_id, 'y' AS variant, y::INTEGER AS y FROM kept
  UNION ALL
  SELECT k.sample_id, v.variant,
         coalesce(k.y, CASE WHEN r.agree AND r.mse <= v.t THEN dn.y END)::INTEGER AS y
  FROM kept k
  CROSS JOIN (VALUES ('y_augment_0.15', 0.15), ('y_augment_0.25', 0.25)) v(variant, t)
  LEFT JOIN report r ON r.sample_id = k.sample_id
  LEFT JOIN kept dn ON dn.sample_id = r.nearest_mse
  WHERE EXISTS (SELECT 1 FROM kept WHERE y IS NULL)
)
"""

NEAREST_NEIGHBOR_REPORT_SQL = NEIGHBOUR_STAGES + "SELECT * FROM report"

IMPUTE_LABELS_SQL = NEIGHBOUR_STAGES + "SELECT sample_id, variant, y FROM variants"

PREPARE_COHORT_SQL = NEIGHBOUR_STAGES + """
, ds AS (SELECT count(das) AS n, avg(das) AS mean, stddev_samp(das) AS sd FROM kept),
dict AS (""" + GENDER_DICTIONARY_SQL + """),
wide AS (
  SELECT sample_id,
         max(y) FILTER (WHERE variant = 'y') AS y,
         coalesce(max(y) FILTER (WHERE variant = 'y_augment_0.15'),
                  CASE WHEN NOT EXISTS (SELECT 1 FROM variants WHERE variant <> 'y') THEN max(y) FILTER (WHERE variant = 'y') END) AS y_aug_015,
         coalesce(max(y) FILTER (WHERE variant = 'y_augment_0.25'),
                  CASE WHEN NOT EXISTS (SELECT 1 FROM variants WHERE variant <> 'y') THEN max(y) FILTER (WHERE variant = 'y') END) AS y_aug_025
  FROM variants GROUP BY sample_id
),
nv AS (SELECT sample_id, count(*) AS n_values FROM mat WHERE value IS NOT NULL GROUP BY sample_id)
SELECT k.sample_id, w.y::INTEGER AS y, w.y_aug_015::INTEGER AS y_aug_015, w.y_aug_025::INTEGER AS y_aug_025,
       CASE WHEN ds.n < 2 OR ds.sd = 0 THEN NULL ELSE (k.das - ds.mean) / ds.sd END AS das_z,
       dict.code AS gender_code, nv.n_values
FROM kept k CROSS JOIN ds JOIN wide w USING (sample_id) JOIN nv USING (sample_id)
LEFT JOIN dict ON dict.gender IS NOT DISTINCT FROM k.gender
"""

PREPARED_TABLE_ROUNDTRIP_SQL = """
WITH pc AS (""" + PREPARE_COHORT_SQL + """),
zz AS (""" + ZSCORE_FEATURES_SQL + """)
SELECT zz.sample_id, zz.probe_id, zz.z, pc.y, pc.y_aug_015, pc.y_aug_025
FROM zz JOIN pc USING (sample_id)
"""

SPLIT_STAGES = COHORT_STAGES + """
, lab_s AS (
  SELECT sample_id,
         (row_number() OVER (ORDER BY md5('42:' || sample_id::VARCHAR), sample_id) - 1) AS r,
         count(*) OVER () AS n
  FROM kept WHERE y IS NOT NULL
)
"""

HOLDOUT_SPLIT_SQL = SPLIT_STAGES + """
SELECT sample_id, r < ceil(0.2 * n) AS is_test FROM lab_s
"""

KFOLD_SPLIT_SQL = SPLIT_STAGES + """
, p AS (SELECT sample_id, r, n // 5 AS q, n % 5 AS rem FROM lab_s)
SELECT sample_id,
       (CASE WHEN r < rem * (q + 1) THEN r // (q + 1)
             ELSE rem + (r - rem * (q + 1)) // q END + 1)::INTEGER AS fold
FROM p
"""

QUANTILE_NORMALIZED_VALUES_SQL = COHORT_STAGES + """
, arr AS (
  SELECT sample_id, run_id, probe_id, CASE WHEN value > 16 THEN log2(value) ELSE value END AS value
  FROM clean WHERE isfinite(value)
),
size AS (SELECT count(*) - 1 AS steps FROM cat),
sorted AS (SELECT sample_id, run_id, list(value ORDER BY value) AS v, count(*) AS n FROM arr GROUP BY sample_id, run_id),
spots AS (
  SELECT v, point, point * (n - 1) // steps AS i, (point * (n - 1) % steps) / steps AS share
  FROM sorted, size, range(steps + 1) AS r(point) WHERE n > 1
),
curve AS (
  SELECT list(mean ORDER BY point) AS c
  FROM (SELECT point, avg(v[i + 1] + share * (coalesce(v[i + 2], v[i + 1]) - v[i + 1])) AS mean FROM spots GROUP BY point)
),
placed AS (
  SELECT *, count(*) OVER (PARTITION BY sample_id, run_id) AS n,
         rank() OVER (PARTITION BY sample_id, run_id ORDER BY value) - 1
         + (count(*) OVER (PARTITION BY sample_id, run_id, value) - 1) / 2 AS below
  FROM arr
),
along AS (SELECT *, CASE WHEN n > 1 THEN below * steps / (n - 1) END AS t FROM placed, size)
SELECT sample_id, run_id, probe_id, value,
       c[floor(t)::INT + 1] + (t - floor(t)) * (coalesce(c[floor(t)::INT + 2], c[floor(t)::INT + 1]) - c[floor(t)::INT + 1]) AS normalized
FROM along, curve
"""

PATIENT_GROUPS_SQL = COHORT_STAGES.replace("WITH", "WITH RECURSIVE", 1) + """
, val AS (
  SELECT sample_id, probe_id, avg(CASE WHEN value > 16 THEN log2(value) ELSE value END) AS value
  FROM clean WHERE isfinite(value) AND sample_id IN (SELECT sample_id FROM kept) GROUP BY sample_id, probe_id
),
near AS (
  SELECT a.sample_id AS a, b.sample_id AS b FROM val a JOIN val b USING (probe_id)
  GROUP BY a.sample_id, b.sample_id HAVING avg((a.value - b.value) ** 2) <= 0.25
),
reach AS (
  SELECT sample_id AS a, sample_id AS b FROM kept
  UNION SELECT reach.a, near.b FROM reach JOIN near ON reach.b = near.a
),
grouped AS (SELECT a AS sample_id, min(b) AS patient_group FROM reach GROUP BY a)
SELECT g.sample_id, patient_group, count(*) OVER (PARTITION BY patient_group) AS n_samples,
       coalesce(min(y) OVER (PARTITION BY patient_group) < max(y) OVER (PARTITION BY patient_group), false) AS label_conflict
FROM grouped g JOIN kept USING (sample_id)
"""

# The p-value has no SQL; it follows from the F score and the counts.
ARM_DIFFERENCES_SQL = COHORT_STAGES + """
, arm AS (
  SELECT probe_id, treatment_arm, count(*) FILTER (y = 1) AS n1, count(*) FILTER (y = 0) AS n0,
         avg(x) FILTER (y = 1) - avg(x) FILTER (y = 0) AS difference,
         var_pop(x) FILTER (y = 1) * n1 + var_pop(x) FILTER (y = 0) * n0 AS within
  FROM lab JOIN sample_meta USING (sample_id) WHERE treatment_arm IS NOT NULL
  GROUP BY probe_id, treatment_arm HAVING n1 > 0 AND n0 > 0
),
probe AS (
  SELECT probe_id, count(*) AS k, sum(n1 + n0) AS n, sum(within) AS w,
         sum(n1 * n0 / (n1 + n0) * difference) / sum(n1 * n0 / (n1 + n0)) AS d
  FROM arm GROUP BY probe_id
),
spread AS (
  SELECT probe_id, sum(n1 * n0 / (n1 + n0) * (difference - d) ** 2) AS s FROM arm JOIN probe USING (probe_id) GROUP BY probe_id
)
SELECT probe_id, treatment_arm, n1, n0, difference,
       CASE WHEN k > 1 AND n > 2 * k AND w > 0 THEN (s / (k - 1)) / (w / (n - 2 * k)) END AS f_score
FROM arm JOIN probe USING (probe_id) JOIN spread USING (probe_id)
"""

CLINICAL_RESPONSE_SQL = """
WITH now AS (""" + UPSERT_LABELS_SQL + """),
visit AS (
  SELECT m.sample_id, m.das28 AS baseline, u.das28 AS latest
  FROM sample_meta m JOIN label_updates u ON u.sample_id = m.sample_id AND u.assessed_at > m.collected_at
  WHERE m.das28 <> -9 AND NOT isnan(m.das28) AND u.das28 <> -9 AND NOT isnan(u.das28)
  QUALIFY row_number() OVER (PARTITION BY m.sample_id ORDER BY u.assessed_at DESC, u.received_at DESC, u.update_id DESC) = 1
),
judged AS (
  SELECT *, round(baseline - latest, 2) AS change,
         CASE WHEN change > 1.2 AND latest <= 3.2 THEN 'good'
              WHEN change > 1.2 OR (change > 0.6 AND latest <= 5.1) THEN 'moderate' ELSE 'none' END AS category
  FROM visit
)
SELECT j.*, (category <> 'none')::INT AS y_clinical, now.y, y_clinical = now.y AS agrees
FROM judged j LEFT JOIN now USING (sample_id)
"""

# Labels come from the label table's own SQL, over views of the rows known by the moment.
COHORT_AS_OF_SQL = """
WITH now AS (""" + UPSERT_LABELS_SQL + """),
known AS (""" + UPSERT_LABELS_SQL.replace("sample_meta", "(SELECT * FROM sample_meta WHERE collected_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00')").replace(
    "label_updates", "(SELECT * FROM label_updates WHERE received_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00')") + """),
val AS (
  SELECT sample_id, count(DISTINCT probe_id) AS n_values FROM measurements
  WHERE loaded_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00' AND value IS NOT NULL AND NOT isnan(value)
    AND probe_id IN (SELECT probe_id FROM probes)
  GROUP BY sample_id
),
joined AS (SELECT known.*, n_values FROM known JOIN val USING (sample_id)),
rule AS (SELECT count(*) FILTER (y IS NULL AND das IS NULL) * 100 < 15 * count(*) AS removes FROM joined)
SELECT sample_id, joined.y, joined.das, n_values, now.y AS y_now
FROM joined JOIN now USING (sample_id), rule
WHERE NOT (removes AND joined.y IS NULL AND joined.das IS NULL)
"""
