"""Shared fragments of the reference SQL that tests run on DuckDB.

Each job module keeps its reference SQL as top-level constants beside the
job; these fragments are the pieces several of them repeat.
"""

# Seconds of a duration text H:MM:SS[.ffffff] (hours unbounded, minutes and
# seconds two digits below 60, six fraction digits), else NULL. ``{c}`` is
# the text column.
DURATION_SECONDS_SQL = r"""(CASE WHEN regexp_matches({c}, '^([0-9]+):([0-5][0-9]):([0-5][0-9])(\.([0-9]{{6}}))?$')
  THEN CAST(CAST(CAST(regexp_extract({c}, '^([0-9]+):', 1) AS HUGEINT) * 3600
                 + CAST(regexp_extract({c}, '^[0-9]+:([0-9]{{2}})', 1) AS INTEGER) * 60
                 + CAST(regexp_extract({c}, '^[0-9]+:[0-9]{{2}}:([0-9]{{2}})', 1) AS INTEGER) AS VARCHAR)
            || '.' || COALESCE(NULLIF(regexp_extract({c}, '\.([0-9]{{6}})$', 1), ''), '0') AS DOUBLE) END)"""

# A finite decimal number in text, as DOUBLE, else NULL. ``{c}`` is the text.
FINITE_DOUBLE_SQL = r"""(CASE WHEN regexp_matches({c}, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
  THEN TRY_CAST(trim({c}) AS DOUBLE) END)"""


def duration_sql(column: str) -> str:
    return DURATION_SECONDS_SQL.format(c=column)


def finite_double_sql(column: str) -> str:
    return FINITE_DOUBLE_SQL.format(c=column)
