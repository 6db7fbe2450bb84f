"""Reference SQL (DuckDB dialect) stating what the core queries return.

These statements restate the rules of the rate and price pipelines in plain
SQL over the input tables registered as views under their own names.  They
expand rates to one row per business day and multiply daily factors, the
most literal form of the rules, so the tests can check the Spark plans --
which compound per month piece instead -- against an independent derivation.
"""

# Cleaning a raw cell: trimmed, with '' and 'n/a' meaning missing.
_CLEAN = "nullif(nullif(trim({c}), ''), 'n/a')"


def _clean(c: str) -> str:
    return _CLEAN.format(c=c)


def _dmy(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match({expr}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') "
            f"THEN try_strptime({expr}, '%d/%m/%Y')::DATE END")


def _dec(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match({expr}, '[+-]?\\d+([.,]\\d+)?') "
            f"THEN replace({expr}, ',', '.')::DOUBLE END")


RATE_CELLS = ["reuniao_num", "reuniao_data", "reuniao_vies", "periodo_vigencia",
               "meta_pctaa", "tban_pctam", "taxa_pct", "taxa_pctaa"]
_ALL_NULL = " AND ".join(f"{c} IS NULL" for c in RATE_CELLS)
_START = "nullif(trim(CASE WHEN contains(trim(periodo_vigencia), '-') THEN split_part(trim(periodo_vigencia), '-', 1) ELSE trim(periodo_vigencia) END), '')"
_END = "nullif(trim(CASE WHEN contains(trim(periodo_vigencia), '-') THEN substr(trim(periodo_vigencia), strpos(trim(periodo_vigencia), '-') + 1) END), '')"

RATE_INGEST_CTES = f"""
latest_file AS (
  SELECT series_id, file_name FROM (
    SELECT series_id, file_name,
           row_number() OVER (PARTITION BY series_id ORDER BY fetched_at DESC, file_name DESC) AS rn
    FROM (SELECT series_id, file_name, max(fetched_at) AS fetched_at FROM rate_history GROUP BY 1, 2))
  WHERE rn = 1),
raw_lines AS (
  SELECT h.* FROM rate_history h JOIN latest_file USING (series_id, file_name)
  WHERE NOT ({_ALL_NULL})),
cells AS (
  SELECT series_id, file_name, row_no, trim(reuniao_num) AS reuniao_num,
         {_clean('reuniao_data')} AS d_txt, {_clean('reuniao_vies')} AS reuniao_vies,
         {_START} AS s_txt, {_END} AS e_txt,
         {_clean('meta_pctaa')} AS m_txt, {_clean('tban_pctam')} AS b_txt,
         {_clean('taxa_pct')} AS t_txt, {_clean('taxa_pctaa')} AS a_txt
  FROM raw_lines),
typed AS (
  SELECT series_id, file_name, row_no, reuniao_num, {_dmy('d_txt')} AS reuniao_data, reuniao_vies,
         {_dmy('s_txt')} AS vigencia_inicio, {_dmy('e_txt')} AS vigencia_fim,
         {_dec('m_txt')} AS meta_pctaa, {_dec('b_txt')} AS tban_pctam,
         {_dec('t_txt')} AS taxa_pct, {_dec('a_txt')} AS taxa_pctaa,
         d_txt, s_txt, e_txt, m_txt, b_txt, t_txt, a_txt
  FROM cells),
ingested AS (
  SELECT series_id, file_name, row_no, reuniao_num, reuniao_data, reuniao_vies, vigencia_inicio,
         vigencia_fim, meta_pctaa, tban_pctam, taxa_pct, taxa_pctaa
  FROM typed
  WHERE NOT ((d_txt IS NOT NULL AND reuniao_data IS NULL) OR (s_txt IS NOT NULL AND vigencia_inicio IS NULL)
          OR (e_txt IS NOT NULL AND vigencia_fim IS NULL) OR (m_txt IS NOT NULL AND meta_pctaa IS NULL)
          OR (b_txt IS NOT NULL AND tban_pctam IS NULL) OR (t_txt IS NOT NULL AND taxa_pct IS NULL)
          OR (a_txt IS NOT NULL AND taxa_pctaa IS NULL)))"""

EFFECTIVE_CTES = RATE_INGEST_CTES + """,
dec AS (
  SELECT g.*, e.target_since, e.band_annual_since, e.calendar_id, e.day_basis,
         coalesce(g.reuniao_data < e.target_since, false) AS before_target
  FROM ingested g LEFT JOIN rate_series s USING (series_id) LEFT JOIN economies e ON e.economy = s.economy
  WHERE g.vigencia_inicio IS NOT NULL
    AND NOT coalesce(list_contains(s.voided_meetings, g.reuniao_data), false)),
one_per_start AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, vigencia_inicio
                                 ORDER BY reuniao_data DESC NULLS LAST, row_no) AS rn FROM dec)
  WHERE rn = 1),
effective AS (
  SELECT series_id, vigencia_inicio AS start_date,
         lead(vigencia_inicio) OVER (PARTITION BY series_id ORDER BY vigencia_inicio) - 1 AS end_date,
         reuniao_data AS meeting_date,
         CASE WHEN before_target THEN NULL ELSE meta_pctaa END AS target_pctaa,
         taxa_pctaa AS realised_pctaa,
         CASE WHEN before_target THEN meta_pctaa END AS band_floor,
         CASE WHEN before_target THEN tban_pctam END AS band_ceiling,
         CASE WHEN before_target THEN (CASE WHEN vigencia_inicio < band_annual_since THEN 'month' ELSE 'year' END) END AS band_unit,
         calendar_id, day_basis,
         max(vigencia_inicio) OVER (PARTITION BY series_id) AS last_start
  FROM one_per_start)"""

_HOLIDAY_COLS = ["new_year", "good_friday", "heroes_day", "labour_day", "independence_day",
                 "all_souls", "republic_day", "christmas", "unity_day", "patron_day", "easter",
                 "carnival", "corpus_christi", "carnival_eve"]

HOLIDAY_CTES = f"""
holiday_cells AS (
  SELECT calendar_id, holiday, try_strptime(trim(cell), '%Y-%m-%d')::DATE AS holiday_date
  FROM (UNPIVOT holiday_calendars ON {', '.join(_HOLIDAY_COLS)} INTO NAME holiday VALUE cell)
  WHERE cell IS NOT NULL),
holiday_days AS (
  SELECT DISTINCT calendar_id, holiday_date FROM holiday_cells WHERE holiday_date IS NOT NULL)"""

DAILY_CTES = EFFECTIVE_CTES + "," + HOLIDAY_CTES + """,
daily AS (
  SELECT e.series_id, d.day::DATE AS day, e.target_pctaa, e.realised_pctaa, e.day_basis, e.last_start,
         power(1 + e.target_pctaa / 100, 1.0 / e.day_basis) AS target_factor,
         power(1 + e.realised_pctaa / 100, 1.0 / e.day_basis) AS realised_factor
  FROM effective e,
       LATERAL (SELECT unnest(generate_series(e.start_date::TIMESTAMP,
                                              coalesce(e.end_date, e.start_date)::TIMESTAMP,
                                              INTERVAL 1 DAY)) AS day) d
  WHERE isodow(d.day) <= 5
    AND NOT EXISTS (SELECT 1 FROM holiday_days h
                    WHERE h.calendar_id = e.calendar_id AND h.holiday_date = d.day::DATE))"""

MONTHLY_RATE_CTES = DAILY_CTES + """,
monthly_rates AS (
  SELECT series_id, date_trunc('month', day)::DATE AS periodo_mes,
         (product(target_factor) - 1) * 100 AS meta_acumulada_mes,
         (product(realised_factor) - 1) * 100 AS selic_acumulada_mes,
         count(*)::INTEGER AS business_days, count(target_pctaa)::INTEGER AS target_days,
         max(last_start) AS last_start
  FROM daily GROUP BY 1, 2),
closed_monthly_rates AS (
  SELECT series_id, periodo_mes, meta_acumulada_mes, selic_acumulada_mes, business_days, target_days
  FROM monthly_rates WHERE periodo_mes < date_trunc('month', last_start)::DATE)"""

PRICE_CELLS = ["ano", "mes", "numero_indice", "var_mensal", "var_trimestral",
                "var_semestral", "var_no_ano", "var_12_meses"]
_NULLS = " + ".join(f"({c} IS NULL)::INTEGER" for c in PRICE_CELLS)

PRICE_CTES = f"""
kept_lines AS (SELECT * FROM price_sheets WHERE {_NULLS} <= 1),
filled AS (
  SELECT *, last_value(ano IGNORE NULLS) OVER (
      PARTITION BY index_id, file_name ORDER BY row_no
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ano_filled
  FROM kept_lines),
price_typed AS (
  SELECT f.index_id, f.file_name, f.row_no, TRY_CAST(trim(f.ano_filled) AS INTEGER) AS ano,
         trim(f.mes) AS mes, nullif(list_position(e.month_labels, trim(f.mes)), 0) AS mes_num,
         {_dec("trim(f.numero_indice)")} AS numero_indice, {_dec("trim(f.var_mensal)")} AS ipca_mes,
         {_dec("trim(f.var_trimestral)")} AS var_trimestral, {_dec("trim(f.var_semestral)")} AS var_semestral,
         {_dec("trim(f.var_no_ano)")} AS var_no_ano, {_dec("trim(f.var_12_meses)")} AS var_12_meses
  FROM filled f LEFT JOIN economies e USING (economy)),
monthly_prices AS (
  SELECT index_id, make_date(ano, mes_num, 1) AS periodo_mes, ano, mes, mes_num,
         (floor(ano / 10) * 10)::INTEGER AS decada, numero_indice, ipca_mes, var_trimestral,
         var_semestral, var_no_ano, var_12_meses
  FROM (SELECT *, row_number() OVER (PARTITION BY index_id, ano, mes_num
                                     ORDER BY file_name DESC, row_no DESC) AS rn
        FROM price_typed WHERE ano IS NOT NULL AND mes_num IS NOT NULL)
  WHERE rn = 1)"""

RATE_HISTORY_INGEST = "WITH " + RATE_INGEST_CTES + "\nSELECT * FROM ingested"

RATE_DECISIONS_EFFECTIVE = "WITH " + EFFECTIVE_CTES + """
SELECT series_id, start_date, end_date, meeting_date, target_pctaa, realised_pctaa,
       band_floor, band_ceiling, band_unit FROM effective"""

RATE_DAILY_BUSINESS = "WITH " + DAILY_CTES + """
SELECT series_id, day, target_pctaa, realised_pctaa, target_factor, realised_factor FROM daily"""

RATE_MONTHLY_COMPOUNDING = "WITH " + MONTHLY_RATE_CTES + "\nSELECT * FROM closed_monthly_rates"

RATE_ANNUAL_COMPOUNDING = "WITH " + DAILY_CTES + """
SELECT series_id, ano, (product(target_factor) - 1) * 100 AS meta_acumulada_ano,
       (product(realised_factor) - 1) * 100 AS selic_acumulada_ano, count(*)::INTEGER AS business_days
FROM (SELECT *, year(day)::INTEGER AS ano FROM daily)
WHERE ano < year(last_start)
GROUP BY series_id, ano"""

PRICE_SHEET_INGEST = "WITH " + PRICE_CTES + "\nSELECT * FROM monthly_prices"

PRICE_ANNUAL = "WITH " + PRICE_CTES + """
SELECT index_id, ano, any_value(decada) AS decada,
       arg_max(var_12_meses, CASE WHEN var_12_meses IS NOT NULL THEN periodo_mes END) AS ipca_acumulado_ano,
       count(*) AS months
FROM monthly_prices GROUP BY index_id, ano"""

INDICATORS_MONTHLY = "WITH " + MONTHLY_RATE_CTES + "," + PRICE_CTES + """
SELECT r.series_id, strftime(r.periodo_mes, '%Y-%m') AS periodo_mes, p.mes, p.ano, p.decada,
       r.meta_acumulada_mes, r.selic_acumulada_mes, p.ipca_mes
FROM closed_monthly_rates r
JOIN rate_series s ON s.series_id = r.series_id AND s.price_index_id IS NOT NULL
JOIN monthly_prices p ON p.index_id = s.price_index_id AND p.periodo_mes = r.periodo_mes"""

HOLIDAY_DATES_INGEST = "WITH " + HOLIDAY_CTES + """
SELECT calendar_id, holiday_date, year(holiday_date)::INTEGER AS year, list_sort(list_distinct(list(holiday))) AS names
FROM holiday_cells WHERE holiday_date IS NOT NULL GROUP BY calendar_id, holiday_date"""
