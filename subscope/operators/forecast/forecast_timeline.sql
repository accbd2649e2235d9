-- Actual daily paid revenue and its weekly-trend forecast on one date axis.
WITH r AS (
  SELECT CAST(lastPaymentReceivedOn AS DATE) AS day, COALESCE(CAST(lastAmountPaidEUR AS DOUBLE), 0.0) AS value,
         lower(regexp_replace(type, '^\s+|\s+$', '', 'g')) AS t, country
  FROM subscription_events WHERE dateUTC IS NOT NULL AND lastPaymentReceivedOn IS NOT NULL
), p AS (SELECT * FROM r WHERE t IN ('new', 'renewed', 'upgraded')),
q AS (SELECT COUNT(*) AS n, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.75) AS p75 FROM p),
k AS (
  SELECT p.* FROM p, q
  WHERE q.n < 20 OR p.value BETWEEN q.p25 - 1.5 * (q.p75 - q.p25) AND q.p75 + 1.5 * (q.p75 - q.p25)
),
kk AS (SELECT t AS series, day, value FROM k),
d AS (SELECT series, day, SUM(value) AS v FROM kk GROUP BY ALL),
lastday AS (SELECT MAX(day) AS last FROM k),
spans AS (SELECT series, MIN(day) AS first FROM d GROUP BY ALL),
dense AS (
  SELECT series, first, CAST(unnest(generate_series(first, (SELECT last FROM lastday), INTERVAL 1 DAY)) AS DATE) AS day FROM spans
),
y AS (
  SELECT a.*, COALESCE(b.v, 0.0) AS y, CAST(date_diff('day', a.first, a.day) AS DOUBLE) AS tt, isodow(a.day) - 1 AS w
  FROM dense a LEFT JOIN d b ON a.series = b.series AND a.day = b.day
),
sizes AS (SELECT series, COUNT(*) AS n FROM y GROUP BY ALL),
byw AS (
  SELECT series, w, COUNT(*) AS n_w, AVG(y) AS y_w, AVG(tt) AS t_w, regr_sxy(y, tt) AS sxy, regr_sxx(y, tt) AS sxx
  FROM y GROUP BY ALL
),
fit AS (
  SELECT series, CASE WHEN SUM(sxx) <> 0 THEN SUM(sxy) / SUM(sxx) ELSE 0.0 END AS slope,
    SUM(y_w * n_w) / SUM(n_w) AS y_all, SUM(t_w * n_w) / SUM(n_w) AS t_all
  FROM byw GROUP BY ALL
),
wanted AS (SELECT * FROM (VALUES ('new'), ('renewed'), ('upgraded')) v(series)),
fut AS (
  SELECT wanted.*, s.first, COALESCE(z.n, 0) AS n,
    CAST(unnest(generate_series((SELECT last FROM lastday) + 1, (SELECT last FROM lastday) + 30, INTERVAL 1 DAY)) AS DATE) AS day
  FROM wanted LEFT JOIN spans s USING (series) LEFT JOIN sizes z USING (series)
),
scored AS (
  SELECT f.*, CAST(date_diff('day', f.first, f.day) AS DOUBLE) AS tt, isodow(f.day) - 1 AS w FROM fut f
),
fc AS (
  SELECT s.series, s.day,
    CASE WHEN s.n >= 5 THEN greatest(COALESCE(b.y_w + fit.slope * (s.tt - b.t_w), fit.y_all + fit.slope * (s.tt - fit.t_all)), 0.0)
         ELSE 0.0 END AS forecast
  FROM scored s LEFT JOIN fit USING (series) LEFT JOIN byw b ON s.series = b.series AND s.w = b.w
),
allfc AS (SELECT series, day, forecast FROM fc UNION ALL SELECT 'total' AS series, day, SUM(forecast) FROM fc GROUP BY day),
d2 AS (SELECT day, t, SUM(value) AS v FROM k GROUP BY 1, 2),
days2 AS (SELECT CAST(unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d2),
h AS (
  SELECT days2.day,
    COALESCE(SUM(v) FILTER (WHERE t = 'new'), 0.0) AS new,
    COALESCE(SUM(v) FILTER (WHERE t = 'renewed'), 0.0) AS renewed,
    COALESCE(SUM(v) FILTER (WHERE t = 'upgraded'), 0.0) AS upgraded
  FROM days2 LEFT JOIN d2 USING (day) GROUP BY days2.day
)
SELECT 'new' AS series, day, 'actual' AS kind, new AS value FROM h
UNION ALL SELECT 'renewed', day, 'actual', renewed FROM h
UNION ALL SELECT 'upgraded', day, 'actual', upgraded FROM h
UNION ALL SELECT 'total', day, 'actual', new + renewed + upgraded FROM h
UNION ALL SELECT series, day, 'forecast', forecast FROM allfc
