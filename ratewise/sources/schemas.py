"""Declared schemas of the raw input tables.

Every raw text cell is read as a string and typed explicitly later, so a
malformed cell can be quarantined instead of silently becoming null.
"""

from pyspark.sql import types as T

_S, _L, _I = T.StringType(), T.LongType(), T.IntegerType()
_TS = T.TimestampNTZType()

# The eight text cells of one rate-decision line, in file order.
RATE_CELLS = ["reuniao_num", "reuniao_data", "reuniao_vies", "periodo_vigencia",
              "meta_pctaa", "tban_pctam", "taxa_pct", "taxa_pctaa"]

# The eight text cells of one price-sheet line, in file order.
PRICE_CELLS = ["ano", "mes", "numero_indice", "var_mensal", "var_trimestral",
               "var_semestral", "var_no_ano", "var_12_meses"]

# Holiday sheet columns, one list of ISO dates per holiday.
HOLIDAY_COLUMNS = ["new_year", "good_friday", "heroes_day", "labour_day",
                   "independence_day", "all_souls", "republic_day", "christmas",
                   "unity_day", "patron_day", "easter", "carnival",
                   "corpus_christi", "carnival_eve"]


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS = {
    "economies": _struct(
        ("economy", _S), ("name", _S), ("calendar_id", _I), ("day_basis", _I),
        ("month_labels", T.ArrayType(_S)), ("target_since", T.DateType()),
        ("band_annual_since", T.DateType()), ("notes", _S)),
    "holiday_calendars": _struct(("calendar_id", _I), *[(c, _S) for c in HOLIDAY_COLUMNS]),
    "holiday_rules": _struct(
        ("rule_id", _L), ("calendar_id", _I), ("holiday", _S), ("month", _I), ("day", _I),
        ("easter_offset", _I), ("first_year", _I)),
    "price_indices": _struct(("index_id", _L), ("economy", _S), ("name", _S),
                             ("kind", _S), ("base_period", _S)),
    "price_sheets": _struct(("index_id", _L), ("economy", _S), ("file_name", _S),
                            ("row_no", _I), *[(c, _S) for c in PRICE_CELLS]),
    "rate_series": _struct(("series_id", _L), ("economy", _S), ("name", _S),
                           ("price_index_id", _L),
                           ("voided_meetings", T.ArrayType(T.DateType()))),
    "rate_history": _struct(("series_id", _L), ("file_name", _S), ("row_no", _I),
                            ("fetched_at", _TS), *[(c, _S) for c in RATE_CELLS]),
    "rate_pages": _struct(("page_id", _L), ("series_id", _L), ("url", _S),
                          ("fetched_at", _TS), ("html", _S)),
    "sheet_archives": _struct(("path", _S), ("index_id", _L), ("fetched_at", _TS),
                              ("content", T.BinaryType())),
}
