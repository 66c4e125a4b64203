"""Shared fragments of the checking SQL (DuckDB dialect) that state what the
reports return.  The tests run this SQL over the same tables, registered as
views under their names, and compare it with the Spark results.
"""

from __future__ import annotations

from strata.schema import ATTRIBUTES

ATTRS = ", ".join(ATTRIBUTES)
LEADING = ("admission_date", "discharge_date", "billing_amount")

# Order that picks a patient's latest admission and breaks ties on equal starts.
LATEST_ORDER = ", ".join(
    [f"{c} DESC NULLS LAST" for c in LEADING] + [f"{c} ASC NULLS LAST" for c in ATTRIBUTES if c not in LEADING]
)

_BLANK = r"[\t\n\x0B\f\r ]"


def sql_int(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '{_BLANK}*[+-]?[0-9]+{_BLANK}*') "
        f"THEN TRY_CAST(regexp_extract({col}, '[+-]?[0-9]+') AS INTEGER) END"
    )


def sql_double(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|[nN][aA][nN]') "
        f"THEN TRY_CAST({col} AS DOUBLE) END"
    )


def sql_date(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({col} AS DATE) END"


def typed_select(source: str) -> str:
    return f"""SELECT name, {sql_int('age')} AS age, gender, blood_type, medical_condition,
  {sql_date('date_of_admission')} AS admission_date, doctor, hospital, insurance_provider,
  {sql_double('billing_amount')} AS billing_amount, {sql_int('room_number')} AS room_number, admission_type,
  {sql_date('discharge_date')} AS discharge_date, medication, test_results
FROM {source}"""


COMPLETE_PREDICATE = " AND ".join(f"{c} IS NOT NULL" for c in ATTRIBUTES) + " AND NOT isnan(billing_amount)"


def cleaning_ctes(source: str = "admission_records") -> str:
    """CTEs typed, dedup, complete and clean over a raw table."""
    return f"""typed AS ({typed_select(source)}),
dedup AS (SELECT DISTINCT * FROM typed),
complete AS (SELECT * FROM dedup WHERE {COMPLETE_PREDICATE}),
clean AS (SELECT * FROM complete WHERE billing_amount >= 0)"""


NORMALIZED = "lower(trim(name, ' '))"

KEYED_CTES = f"""keymap AS (
  SELECT normalized_name, printf('P%05d', row_number() OVER (ORDER BY normalized_name)) AS patient_key
  FROM (SELECT DISTINCT {NORMALIZED} AS normalized_name FROM clean)),
keyed AS (
  SELECT k.patient_key, k.normalized_name, c.* FROM (SELECT *, {NORMALIZED} AS nn FROM clean) c
  JOIN keymap k ON c.nn = k.normalized_name)"""

LATEST_CTE = f"""latest AS (
  SELECT patient_key, {ATTRS} FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_key ORDER BY {LATEST_ORDER}) AS rn FROM keyed) WHERE rn = 1)"""


def exact_money(col: str) -> str:
    """The value's shortest decimal text as an exact decimal."""
    return f"TRY_CAST(CAST({col} AS VARCHAR) AS DECIMAL(38,18))"


def rounded_total(s: str) -> str:
    """Exact decimal sum rounded half up to cents, as double."""
    return f"CAST(CAST(round({s}, 2) AS DECIMAL(38,2)) AS DOUBLE)"


def rounded_mean(s: str, n: str) -> str:
    """Exact mean s/n rounded half up to cents, as double.

    A double estimate of the cents is corrected with exact comparisons:
    k is right when (2k-1)n <= 200s < (2k+1)n.
    """
    k0 = f"CAST(floor(CAST({s} AS DOUBLE) / {n} * 100 + 0.5) AS HUGEINT)"
    s200 = f"(CAST({s} AS DECIMAL(38,18)) * 200)"
    k = (
        f"(CASE WHEN {s200} < (2 * {k0} - 1) * {n} THEN {k0} - 1 "
        f"WHEN {s200} >= (2 * {k0} + 1) * {n} THEN {k0} + 1 ELSE {k0} END)"
    )
    return f"(CASE WHEN {n} > 0 THEN CAST({k} AS DOUBLE) / 100 END)"


def exact_mean_double(unscaled: str, n: str) -> str:
    """Mean of values whose sum, times 10^18, is the integer ``unscaled``: the exact
    quotient rounded half up to 18 decimals, read as the nearest double."""
    q = f"(sign({unscaled}) * ((2 * abs({unscaled}) + {n}) // (2 * {n})))"
    return f"(CASE WHEN {n} > 0 THEN CAST(CAST({q} AS VARCHAR) || 'e-18' AS DOUBLE) END)"


def unscaled_money_sum(col: str) -> str:
    """Exact decimal sum of a double column as an integer count of 10^-18 units."""
    return f"CAST(replace(CAST(sum({exact_money(col)}) AS VARCHAR), '.', '') AS HUGEINT)"


def summary_sql(base_ctes: str, base: str, group_expr: str, group_name: str, count_name: str, with_age: bool) -> str:
    """Per-group count, optional mean age, total and mean billing over ``base``."""
    age_cols = ", sum(age) AS age_s, count(age) AS age_n" if with_age else ""
    age_out = f", {rounded_mean('age_s', 'age_n')} AS average_age" if with_age else ""
    return f"""WITH {base_ctes},
g AS (
  SELECT {group_expr} AS {group_name}, count(*) AS {count_name}{age_cols},
         sum({exact_money('billing_amount')}) AS bill_s, count({exact_money('billing_amount')}) AS bill_n
  FROM {base} GROUP BY 1)
SELECT {group_name}, {count_name}{age_out},
       {rounded_total('bill_s')} AS total_billing, {rounded_mean('bill_s', 'bill_n')} AS average_billing
FROM g"""


HISTORY_COLS = f"patient_key, {ATTRS}, effective_start_date, effective_end_date, is_current"

CURRENT_CTE = "cur AS (SELECT * FROM patient_history WHERE is_current)"


def merge_ctes(history: str, changes: str, skip_unchanged: bool = True, prefix: str = "m") -> str:
    """CTEs ending in ``{prefix}_out``: ``history`` with ``changes`` merged (Type 2 rules)."""
    same = " AND ".join(f"{c} IS NOT DISTINCT FROM lag({c}) OVER w" for c in ATTRIBUTES)
    keep = "NOT (is_change AND same)" if skip_unchanged else "TRUE"
    p = prefix
    return f"""{p}_cur AS (SELECT * FROM {history} WHERE is_current),
{p}_s0 AS (SELECT patient_key, max(effective_start_date) AS s0 FROM {p}_cur GROUP BY 1),
{p}_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY patient_key, effective_start_date ORDER BY {LATEST_ORDER}) AS rk
  FROM (SELECT DISTINCT patient_key, {ATTRS}, effective_start_date FROM {changes})),
{p}_live AS (
  SELECT r.* FROM {p}_ranked r LEFT JOIN {p}_s0 s USING (patient_key)
  WHERE rk = 1 AND (s.s0 IS NULL OR r.effective_start_date > s.s0)),
{p}_u AS (
  SELECT patient_key, {ATTRS}, effective_start_date, effective_end_date, is_current, FALSE AS is_change FROM {p}_cur
  UNION ALL
  SELECT patient_key, {ATTRS}, effective_start_date, NULL::DATE, NULL::BOOLEAN, TRUE FROM {p}_live),
{p}_seq AS (
  SELECT *, (row_number() OVER w > 1) AND {same} AS same FROM {p}_u
  WINDOW w AS (PARTITION BY patient_key ORDER BY effective_start_date, is_change)),
{p}_kept AS (SELECT * FROM {p}_seq WHERE {keep}),
{p}_fin AS (
  SELECT *, coalesce(lead(is_change) OVER w2, FALSE) AS nxt_change, lead(effective_start_date) OVER w2 AS nxt_start
  FROM {p}_kept WINDOW w2 AS (PARTITION BY patient_key ORDER BY effective_start_date, is_change)),
{p}_out AS (
  SELECT patient_key, {ATTRS}, effective_start_date,
    CASE WHEN nxt_change THEN nxt_start - 1 WHEN is_change THEN DATE '9999-12-31' ELSE effective_end_date END
      AS effective_end_date,
    CASE WHEN nxt_change THEN FALSE WHEN is_change THEN TRUE ELSE is_current END AS is_current
  FROM {p}_fin
  UNION ALL
  SELECT {HISTORY_COLS} FROM {history} WHERE NOT is_current)"""
