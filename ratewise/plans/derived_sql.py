"""Reference SQL (DuckDB dialect) for the analyses that start from the core tables.

Each statement takes a core query's reference SQL as its input and restates one
analysis on top of it.
"""

from __future__ import annotations

from .reference_sql import (PRICE_CELLS, RATE_CELLS, INDICATORS_MONTHLY, PRICE_ANNUAL, PRICE_SHEET_INGEST, RATE_ANNUAL_COMPOUNDING,
                            RATE_DECISIONS_EFFECTIVE, RATE_HISTORY_INGEST)

INDICATORS_ANNUAL = f"""
SELECT r.series_id, r.ano, (r.ano // 10 * 10)::INTEGER AS decada, r.meta_acumulada_ano, r.selic_acumulada_ano, p.ipca_acumulado_ano
FROM ({RATE_ANNUAL_COMPOUNDING}) r JOIN rate_series s USING (series_id)
JOIN ({PRICE_ANNUAL}) p ON p.index_id = s.price_index_id AND p.ano = r.ano"""

DECADE_MEAN_PIVOT = f"""
SELECT series_id, decada, count(*) AS years, avg(selic_acumulada_ano) AS mean_selic, avg(meta_acumulada_ano) AS mean_meta,
       avg(ipca_acumulado_ano) AS mean_ipca
FROM ({INDICATORS_ANNUAL}) GROUP BY series_id, decada"""

REAL_INTEREST_RATE_MONTHLY = f"""
SELECT series_id, periodo_mes, ((1 + selic_acumulada_mes / 100) / nullif(1 + ipca_mes / 100, 0) - 1) * 100 AS real_mes,
       meta_acumulada_mes - selic_acumulada_mes AS spread_mes
FROM ({INDICATORS_MONTHLY})"""

# The p-value has no function here; the correlation it follows from is compared.
LAGGED_CORRELATION = f"""
SELECT series_id, 10 AS k, count(x + ipca_mes) AS n, corr(x, ipca_mes) AS r
FROM (SELECT *, lead(selic_acumulada_mes, 10) OVER (PARTITION BY series_id ORDER BY periodo_mes) AS x FROM ({INDICATORS_MONTHLY}))
WHERE x IS NOT NULL AND ipca_mes IS NOT NULL GROUP BY series_id"""

ECONOMY_INFLATION_PANEL = f"""
SELECT i.economy, p.periodo_mes, count(DISTINCT p.index_id) AS indices, count(p.ipca_mes) AS reporting, avg(p.ipca_mes) AS mean_ipca,
       CASE WHEN count(p.ipca_mes) > 1 THEN stddev_samp(p.ipca_mes) END AS std_ipca,
       avg(p.ipca_mes) FILTER (i.kind = 'headline') AS headline_mean
FROM ({PRICE_SHEET_INGEST}) p JOIN price_indices i USING (index_id) GROUP BY i.economy, p.periodo_mes"""

MEETING_GAP_SUMMARY = f"""
SELECT series_id, count(gap) AS n_gaps, avg(gap) AS mean_gap, median(gap) AS median_gap
FROM (SELECT series_id, lead(reuniao_data) OVER (PARTITION BY series_id ORDER BY reuniao_data) - reuniao_data AS gap
      FROM (SELECT DISTINCT series_id, reuniao_data FROM ({RATE_HISTORY_INGEST}) WHERE reuniao_data IS NOT NULL))
WHERE gap IS NOT NULL GROUP BY series_id"""

ROLLING_MEETING_RATE = f"""
SELECT series_id, start_date, target_pctaa, CASE WHEN n = 8 THEN mean END AS rolling_mean, CASE WHEN n = 8 THEN deviation END AS rolling_std
FROM (SELECT *, count(target_pctaa) OVER eight AS n, avg(target_pctaa) OVER eight AS mean, stddev_samp(target_pctaa) OVER eight AS deviation
      FROM ({RATE_DECISIONS_EFFECTIVE})
      WINDOW eight AS (PARTITION BY series_id ORDER BY start_date ROWS BETWEEN 7 PRECEDING AND CURRENT ROW))"""

START_ORDER_VIOLATIONS = f"""
SELECT series_id, file_name, row_no, vigencia_inicio, next_row_no, next_start
FROM (SELECT *, lead(row_no) OVER line AS next_row_no, lead(vigencia_inicio) OVER line AS next_start
      FROM ({RATE_HISTORY_INGEST}) WINDOW line AS (PARTITION BY series_id, file_name ORDER BY row_no))
WHERE vigencia_inicio <= next_start"""

EXTRAORDINARY_MEETINGS = f"""
SELECT series_id, file_name, row_no, reuniao_num, reuniao_data, CASE WHEN contains(reuniao_num, 'Pres.') THEN 'decree' ELSE 'extraordinary' END AS kind,
       max(CASE WHEN contains(reuniao_num, 'ex') THEN reuniao_data END) OVER (PARTITION BY series_id) AS last_extraordinary
FROM ({RATE_HISTORY_INGEST}) WHERE contains(reuniao_num, 'ex') OR contains(reuniao_num, 'Pres.')"""

KERNEL_DENSITY = f"""
WITH series AS (SELECT index_id, list(ipca_mes) AS v, count(ipca_mes) AS n, min(ipca_mes) AS low, max(ipca_mes) AS high,
                       stddev_samp(ipca_mes) * pow(count(ipca_mes), -0.2) AS h
                FROM ({PRICE_SHEET_INGEST}) WHERE ipca_mes IS NOT NULL GROUP BY index_id HAVING count(*) > 1),
     grid AS (SELECT *, unnest(range(200))::INTEGER AS point FROM series WHERE low < high),
     placed AS (SELECT *, low + point * (high - low) / 199 AS x FROM grid)
SELECT index_id, point, x, list_sum(list_transform(v, lambda y: exp(-0.5 * pow((x - y) / h, 2)))) / (n * h * sqrt(2 * pi())) AS density FROM placed"""

SERIES_HIGHLIGHTS = f"""
WITH months AS (UNPIVOT (SELECT series_id, periodo_mes, selic_acumulada_mes AS rate, ipca_mes AS inflation FROM ({INDICATORS_MONTHLY}))
                ON rate, inflation INTO NAME measure VALUE v),
     years AS (SELECT series_id, measure, left(periodo_mes, 4) AS period, max(v) FILTER (periodo_mes LIKE '%-01') AS first,
                      max(v) FILTER (periodo_mes LIKE '%-12') AS last, stddev_samp(v) AS volatility
               FROM months GROUP BY ALL HAVING count(*) = 12),
     figures AS (SELECT series_id, measure, 'value' AS figure, periodo_mes AS period, v FROM months
                 UNION ALL SELECT series_id, measure, 'change', period, (last - first) / nullif(first, 0) * 100 FROM years
                 UNION ALL SELECT series_id, measure, 'volatility', period, volatility FROM years),
     ranges AS (SELECT series_id, measure, figure, max(v) AS high, min(v) AS low FROM figures WHERE v IS NOT NULL GROUP BY ALL),
     extremes AS (SELECT series_id, measure, figure, 'highest' AS extreme, high AS amount FROM ranges
                  UNION ALL SELECT series_id, measure, figure, 'lowest', low FROM ranges)
SELECT series_id, measure, figure, extreme, min(period) AS period, any_value(amount) AS amount
FROM extremes JOIN figures USING (series_id, measure, figure) WHERE abs(v - amount) < 1e-9 GROUP BY series_id, measure, figure, extreme"""

PRICE_FIGURES_CHECK = f"""
WITH prices AS (FROM ({PRICE_SHEET_INGEST})),
     figures AS (UNPIVOT (SELECT index_id, periodo_mes, numero_indice, ipca_mes, var_trimestral, var_semestral, var_12_meses, var_no_ano FROM prices)
                 ON ipca_mes, var_trimestral, var_semestral, var_12_meses, var_no_ano INTO NAME figure VALUE published),
     gaps AS (SELECT f.index_id, f.figure, abs(f.published - (f.numero_indice / e.numero_indice - 1) * 100) AS gap
              FROM figures f JOIN prices e ON e.index_id = f.index_id AND e.numero_indice <> 0 AND e.periodo_mes = CASE f.figure
                   WHEN 'ipca_mes' THEN f.periodo_mes - INTERVAL 1 MONTH WHEN 'var_trimestral' THEN f.periodo_mes - INTERVAL 3 MONTH
                   WHEN 'var_semestral' THEN f.periodo_mes - INTERVAL 6 MONTH WHEN 'var_12_meses' THEN f.periodo_mes - INTERVAL 12 MONTH
                   ELSE date_trunc('year', f.periodo_mes) - INTERVAL 1 MONTH END)
SELECT index_id, figure, count(*) AS months, count(*) FILTER (gap > 0.05) AS off, max(gap) AS greatest_gap
FROM gaps WHERE gap IS NOT NULL GROUP BY index_id, figure"""

OUTLIER_GAP_CTES = f"""
WITH meetings AS (SELECT series_id, reuniao_data, row_number() OVER line AS seq, lead(reuniao_data) OVER line - reuniao_data AS gap
                  FROM (SELECT DISTINCT series_id, reuniao_data FROM ({RATE_HISTORY_INGEST}) WHERE reuniao_data IS NOT NULL)
                  WINDOW line AS (PARTITION BY series_id ORDER BY reuniao_data)),
     fences AS (SELECT series_id, quantile_cont(gap, 0.25) AS q1, quantile_cont(gap, 0.75) AS q3 FROM meetings GROUP BY series_id)"""

GAP_OUTLIER_CONTEXT = OUTLIER_GAP_CTES + """
SELECT g.series_id, g.reuniao_data AS flagged_meeting, near.reuniao_data AS neighbour_meeting, (near.seq - g.seq)::INTEGER AS "offset"
FROM meetings g JOIN fences f USING (series_id) JOIN meetings near ON near.series_id = g.series_id AND abs(near.seq - g.seq) <= 2
WHERE g.gap < q1 - 1.5 * (q3 - q1) OR g.gap > q3 + 1.5 * (q3 - q1)"""


def _repeats(table: str, cells: list[str]) -> str:
    line = ", ".join(cells)
    return f"""
SELECT '{table}' AS table_name, later.file_name, later.row_no, min(earlier.row_no) AS first_row_no
FROM (SELECT file_name, row_no, [{line}] AS cells FROM {table} WHERE coalesce({line}) IS NOT NULL) later
JOIN (SELECT file_name, row_no, [{line}] AS cells FROM {table}) earlier
  ON earlier.file_name = later.file_name AND earlier.cells = later.cells AND earlier.row_no < later.row_no
GROUP BY later.file_name, later.row_no"""


REPEATED_LINE_REPORT = _repeats("rate_history", RATE_CELLS) + "\nUNION ALL" + _repeats("price_sheets", PRICE_CELLS)

SEASONAL_DISTRIBUTION = f"""
WITH changes AS (SELECT index_id, mes_num, ipca_mes, ipca_mes - lag(ipca_mes) OVER (PARTITION BY index_id ORDER BY periodo_mes) AS diff
                 FROM ({PRICE_SHEET_INGEST})),
     measured AS (SELECT index_id, mes_num, 'level' AS measure, ipca_mes AS v FROM changes
                  UNION ALL SELECT index_id, mes_num, 'diff', diff FROM changes),
     months AS (SELECT index_id, measure, mes_num, list(v) AS vs, count(v) AS n, min(v) AS low, max(v) AS high,
                       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3,
                       stddev_samp(v) * pow(count(v), -0.2) AS h
                FROM measured WHERE v IS NOT NULL GROUP BY index_id, measure, mes_num HAVING count(*) > 1),
     grid AS (SELECT *, unnest(range(100))::INTEGER AS point FROM months WHERE low < high),
     placed AS (SELECT *, low - 2 * h + point * (high - low + 4 * h) / 99 AS x FROM grid)
SELECT index_id, measure, mes_num, point, x, n, q1, median, q3,
       list_sum(list_transform(vs, lambda y: exp(-0.5 * pow((x - y) / h, 2)))) / (n * h * sqrt(2 * pi())) AS density
FROM placed"""
