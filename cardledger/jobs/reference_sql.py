"""Reference SQL for the jobs, in the DuckDB dialect, over the source tables
registered as views under their own names.

Each constant states what one job returns, written independently of the Spark
code, and the tests compare the two. DuckDB differs from Spark in a few places
that the text accounts for: ``concat`` skips NULLs there (``||`` does not), sums
of BIGINT widen to HUGEINT (cast back), and text converts with ``try_strptime``.
"""

# Shared common table expressions ----------------------------------------------------------

_EPOCH = "TIMESTAMP '1970-01-01 00:00:00'"


def _long(c: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({c}), '-?[0-9]+') "
            f"THEN TRY_CAST(trim({c}) AS BIGINT) END")


def _int(c: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({c}), '-?[0-9]+') "
            f"THEN TRY_CAST(trim({c}) AS INTEGER) END")


def _ts(c: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({c}), "
            f"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime(trim({c}), '%Y-%m-%d %H:%M:%S') END")


CARD_COLUMNS = ("card_number, card_type, full_name, contact_number, email, address, city, "
                "country, issue_date, update_date, billing_day, card_limit, active_flag")

_CARD_TIES = ", ".join(f"{c} DESC NULLS LAST" for c in (
    "card_type", "full_name", "contact_number", "email", "address", "city", "country",
    "issue_date", "billing_day", "card_limit", "active_flag"))

STAGE_CARD_DETAILS_CTE = """
stage_card_details AS (
  SELECT c.c_number AS card_number, c.c_type AS card_type, c.full_name, c.mob AS contact_number,
         c.email, a.street AS address, ci.ct_name AS city, co.cn_name AS country, c.issue_date,
         c.update_date, c.billing_date AS billing_day, c.c_limit AS card_limit,
         c.act_flag AS active_flag
  FROM card c
  LEFT JOIN address a ON c.add_id = a.add_id
  LEFT JOIN city ci ON a.ct_id = ci.ct_id
  LEFT JOIN country co ON ci.cn_id = co.cn_id
)"""

HISTORY_CARDS_CTE = STAGE_CARD_DETAILS_CTE + f""",
history_cards AS (
  SELECT {CARD_COLUMNS} FROM (
    SELECT * REPLACE (coalesce(update_date, {_EPOCH}) AS update_date),
           row_number() OVER (PARTITION BY card_number
                              ORDER BY coalesce(update_date, {_EPOCH}) DESC, {_CARD_TIES}) AS rn
    FROM stage_card_details) WHERE rn = 1
)"""

STAGE_DEBIT_DETAILS_CTE = """
stage_debit_details AS (
  SELECT c_number AS card_number, tx_id, tx_date AS tx_time, amt_spend AS amount, category,
         d_status AS status
  FROM cc_debit
)"""

STAGE_CREDIT_DETAILS_CTE = """
stage_credit_details AS (
  SELECT p.c_number AS card_number, p.tx_id, p.tx_date AS tx_time, p.amt_paid AS amount,
         p.c_status AS status, t.tx_type_desc AS paid_by
  FROM cc_paid p LEFT JOIN tx_type t ON p.tx_type_id = t.tx_type_id
)"""

HISTORY_CTES = ",".join([HISTORY_CARDS_CTE, STAGE_DEBIT_DETAILS_CTE, STAGE_CREDIT_DETAILS_CTE])

CARD_FEED_CTE = f"""
card_feed AS (
  SELECT {_long('c_number')} AS c_number, full_name, {_long('mob')} AS mob, email,
         {_ts('issue_date')} AS issue_date, {_ts('update_date')} AS update_date,
         {_ts('exp_date')} AS exp_date, {_int('billing_date')} AS billing_date,
         {_long('c_limit')} AS c_limit, act_flag, add_id, c_type
  FROM card_delta
)"""

DEBIT_FEED_CTE = f"""
debit_feed AS (
  SELECT {_long('c_number')} AS c_number, tx_id, {_ts('tx_date')} AS tx_date,
         {_long('amt_spend')} AS amt_spend, category, d_status
  FROM cc_debit_delta
)"""

PAID_FEED_CTE = f"""
paid_feed AS (
  SELECT {_long('c_number')} AS c_number, tx_id, {_ts('tx_date')} AS tx_date,
         {_long('amt_paid')} AS amt_paid, c_status, tx_type_id
  FROM cc_paid_delta
)"""

DELTA_CARD_DETAILS_CTE = CARD_FEED_CTE + """,
delta_card_details AS (
  SELECT c.c_number AS card_number, c.c_type AS card_type, c.full_name, c.mob AS contact_number,
         c.email, a.street AS address, ci.ct_name AS city, co.cn_name AS country, c.issue_date,
         c.update_date, c.billing_date AS billing_day, c.c_limit AS card_limit,
         c.act_flag AS active_flag
  FROM card_feed c
  LEFT JOIN address_delta a ON c.add_id = a.add_id
  LEFT JOIN city ci ON a.ct_id = ci.ct_id
  LEFT JOIN country co ON ci.cn_id = co.cn_id
  WHERE c.c_number IS NOT NULL
)"""

DELTA_DEBIT_DETAILS_CTE = DEBIT_FEED_CTE + """,
delta_debit_details AS (
  SELECT c_number AS card_number, tx_id, tx_date AS tx_time, amt_spend AS amount, category,
         d_status AS status
  FROM debit_feed WHERE tx_id IS NOT NULL
)"""

DELTA_CREDIT_DETAILS_CTE = PAID_FEED_CTE + """,
delta_credit_details AS (
  SELECT p.c_number AS card_number, p.tx_id, p.tx_date AS tx_time, p.amt_paid AS amount,
         p.c_status AS status, t.tx_type_desc AS paid_by
  FROM paid_feed p LEFT JOIN tx_type t ON p.tx_type_id = t.tx_type_id
  WHERE p.tx_id IS NOT NULL
)"""

MERGED_CARDS_CTE = f"""
merged_cards AS (
  SELECT {CARD_COLUMNS} FROM (
    SELECT *, row_number() OVER (PARTITION BY card_number
                                 ORDER BY update_date DESC, side DESC, {_CARD_TIES}) AS rn
    FROM (SELECT * REPLACE (coalesce(update_date, {_EPOCH}) AS update_date), 0 AS side
          FROM history_cards
          UNION ALL
          SELECT * REPLACE (coalesce(update_date, {_EPOCH}) AS update_date), 1 AS side
          FROM delta_card_details)) WHERE rn = 1
)"""

MERGED_LEDGERS_CTE = """
merged_debits AS (
  SELECT DISTINCT * FROM (SELECT * FROM stage_debit_details UNION ALL
                          SELECT * FROM delta_debit_details)
),
merged_credits AS (
  SELECT DISTINCT * FROM (SELECT * FROM stage_credit_details UNION ALL
                          SELECT * FROM delta_credit_details)
)"""

ALL_CTES = ",".join([HISTORY_CTES, DELTA_CARD_DETAILS_CTE, DELTA_DEBIT_DETAILS_CTE,
                     DELTA_CREDIT_DETAILS_CTE, MERGED_CARDS_CTE, MERGED_LEDGERS_CTE])


def _report(cards: str, debits: str, credits: str, missing_as_zero: bool = False) -> str:
    spent, paid = (f"coalesce(sum({c}), 0)" if missing_as_zero else f"sum({c})" for c in ("spent", "paid"))
    return f"""
  SELECT card_number, card_type, full_name, contact_number AS mobile, email,
         address || '_' || city || '_' || country AS cust_address, billing_day, card_limit,
         CAST(card_limit - owed AS BIGINT) AS available_limit, CAST(owed AS BIGINT) AS outstanding_amount
  FROM (SELECT card_number, {spent} - {paid} AS owed
        FROM (SELECT card_number, amount AS spent, NULL AS paid, status FROM {debits}
              UNION ALL SELECT card_number, NULL, amount, status FROM {credits})
        WHERE upper(status) = 'SUCCESS' GROUP BY card_number)
  JOIN {cards} USING (card_number)
  WHERE owed <> 0 AND active_flag = 'A' AND card_limit IS NOT NULL"""


# Staging ------------------------------------------------------------------------------------

STAGE_CARD_DETAILS = f"WITH {STAGE_CARD_DETAILS_CTE} SELECT * FROM stage_card_details"
STAGE_DEBIT_DETAILS = f"WITH {STAGE_DEBIT_DETAILS_CTE} SELECT * FROM stage_debit_details"
STAGE_CREDIT_DETAILS = f"WITH {STAGE_CREDIT_DETAILS_CTE} SELECT * FROM stage_credit_details"
DELTA_CARD_DETAILS = f"WITH {DELTA_CARD_DETAILS_CTE} SELECT * FROM delta_card_details"
DELTA_DEBIT_DETAILS = f"WITH {DELTA_DEBIT_DETAILS_CTE} SELECT * FROM delta_debit_details"
DELTA_CREDIT_DETAILS = f"WITH {DELTA_CREDIT_DETAILS_CTE} SELECT * FROM delta_credit_details"

# Merges -------------------------------------------------------------------------------------

MERGE_CARDS = f"WITH {ALL_CTES} SELECT * FROM merged_cards"
MERGE_DEBITS = f"WITH {ALL_CTES} SELECT * FROM merged_debits"
MERGE_CREDITS = f"WITH {ALL_CTES} SELECT * FROM merged_credits"


def _by_id(current: str, batch: str, cols: str) -> str:
    ties = ", ".join(f"{c.strip()} DESC NULLS LAST" for c in cols.split(",")
                     if c.strip() != "tx_id")
    return f"""WITH {ALL_CTES},
batch_cut AS (
  SELECT {cols} FROM (
    SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY {ties}) AS rn
    FROM {batch} WHERE tx_id IS NOT NULL) WHERE rn = 1
)
SELECT {cols} FROM {current} s
WHERE s.tx_id IS NOT NULL AND s.tx_id NOT IN (SELECT tx_id FROM batch_cut)
UNION ALL SELECT {cols} FROM batch_cut"""


MERGE_DEBITS_BY_ID = _by_id("stage_debit_details", "delta_debit_details",
                            "card_number, tx_id, tx_time, amount, category, status")
MERGE_CREDITS_BY_ID = _by_id("stage_credit_details", "delta_credit_details",
                             "card_number, tx_id, tx_time, amount, status, paid_by")

# The report ---------------------------------------------------------------------------------

BILL_REPORT = f"WITH {HISTORY_CTES} {_report('history_cards', 'stage_debit_details', 'stage_credit_details')}"
BILL_REPORT_MISSING_AS_ZERO = (
    f"WITH {HISTORY_CTES} "
    f"{_report('history_cards', 'stage_debit_details', 'stage_credit_details', True)}")

CARD_BALANCES = f"""WITH {HISTORY_CTES}
SELECT c.card_number, c.active_flag, c.card_limit, d.total AS debit_total, p.total AS credit_total,
       CAST(c.card_limit - d.total + p.total AS BIGINT) AS available_limit,
       CAST(d.total - p.total AS BIGINT) AS outstanding_amount
FROM history_cards c
LEFT JOIN (SELECT card_number, CAST(sum(amount) AS BIGINT) AS total FROM stage_debit_details
           WHERE upper(status) = 'SUCCESS' GROUP BY card_number) d ON c.card_number = d.card_number
LEFT JOIN (SELECT card_number, CAST(sum(amount) AS BIGINT) AS total FROM stage_credit_details
           WHERE upper(status) = 'SUCCESS' GROUP BY card_number) p ON c.card_number = p.card_number"""

SUCCESSFUL_TOTALS = """
SELECT 'debit' AS ledger, c_number AS card_number, CAST(sum(amt_spend) AS BIGINT) AS total,
       count(*) AS tx_count
FROM cc_debit WHERE upper(d_status) = 'SUCCESS' GROUP BY c_number
UNION ALL
SELECT 'credit', c_number, CAST(sum(amt_paid) AS BIGINT), count(*)
FROM cc_paid WHERE upper(c_status) = 'SUCCESS' GROUP BY c_number"""

ADDRESS_LABEL = f"""WITH {STAGE_CARD_DETAILS_CTE}
SELECT card_number, address || '_' || city || '_' || country AS cust_address
FROM stage_card_details"""

ACTIVE_CARDS = f"WITH {HISTORY_CARDS_CTE} SELECT * FROM history_cards WHERE active_flag = 'A'"

PREVIEW_CARDS = f"""WITH {HISTORY_CARDS_CTE}
SELECT * FROM history_cards ORDER BY card_number LIMIT 20"""

OVER_LIMIT_CARDS = f"""WITH {HISTORY_CTES}, report AS ({_report('history_cards', 'stage_debit_details', 'stage_credit_details')})
SELECT card_number, card_limit, outstanding_amount FROM report
WHERE outstanding_amount > card_limit"""

COUNTRY_OUTSTANDING = f"""WITH {HISTORY_CTES}, report AS ({_report('history_cards', 'stage_debit_details', 'stage_credit_details')})
SELECT c.country, count(*) AS cards, CAST(sum(r.outstanding_amount) AS BIGINT) AS outstanding_total,
       count(*) FILTER (WHERE r.outstanding_amount < 0) AS negative_cards
FROM report r LEFT JOIN history_cards c ON r.card_number = c.card_number
GROUP BY c.country"""

LAST_PAYMENT_AGE = f"""WITH {HISTORY_CTES}, report AS ({_report('history_cards', 'stage_debit_details', 'stage_credit_details')})
SELECT r.card_number, l.last_payment,
       CAST(date_diff('day', CAST(l.last_payment AS DATE), DATE '2025-01-01') AS INTEGER) AS days_since
FROM report r LEFT JOIN (SELECT card_number, max(tx_time) AS last_payment FROM stage_credit_details
                         WHERE upper(status) = 'SUCCESS' GROUP BY card_number) l
       ON r.card_number = l.card_number"""

CARD_SUMMARY = f"""WITH {HISTORY_CTES},
d AS (SELECT card_number,
             CAST(sum(amount) FILTER (WHERE upper(status) = 'SUCCESS') AS BIGINT) AS total,
             count(*) FILTER (WHERE upper(status) = 'SUCCESS') AS n, max(tx_time) AS last_tx
      FROM stage_debit_details GROUP BY card_number),
p AS (SELECT card_number,
             CAST(sum(amount) FILTER (WHERE upper(status) = 'SUCCESS') AS BIGINT) AS total,
             count(*) FILTER (WHERE upper(status) = 'SUCCESS') AS n, max(tx_time) AS last_tx
      FROM stage_credit_details GROUP BY card_number)
SELECT c.card_number, c.card_type, c.country, c.active_flag, c.card_limit,
       d.total AS debit_total, p.total AS credit_total, coalesce(d.n, 0) AS debit_count,
       coalesce(p.n, 0) AS credit_count,
       CASE WHEN d.last_tx IS NULL THEN p.last_tx WHEN p.last_tx IS NULL THEN d.last_tx
            ELSE greatest(d.last_tx, p.last_tx) END AS last_tx
FROM history_cards c LEFT JOIN d ON c.card_number = d.card_number
LEFT JOIN p ON c.card_number = p.card_number"""

PAYMENT_TYPE_MIX = f"""WITH {STAGE_CREDIT_DETAILS_CTE},
t AS (SELECT paid_by, count(*) AS payments, CAST(sum(amount) AS BIGINT) AS total
      FROM stage_credit_details WHERE upper(status) = 'SUCCESS' GROUP BY paid_by)
SELECT paid_by, payments, total, total / (SELECT sum(total) FROM t) AS share FROM t"""

# Feed checks --------------------------------------------------------------------------------


def _feed_checks(feed: str, key: str, integers: tuple, timestamps: tuple, texts: dict) -> str:
    parts = [f"SELECT '{key}' AS column_name, {key} AS raw_value, 'missing_key' AS problem "
             f"FROM {feed} WHERE {key} IS NULL OR trim({key}) = ''"]
    for c in integers:
        parts.append(f"SELECT '{c}', {c}, 'bad_value' FROM {feed} WHERE trim({c}) <> '' AND "
                     f"NOT coalesce(regexp_full_match(trim({c}), '-?[0-9]+') AND "
                     f"TRY_CAST(trim({c}) AS BIGINT) "
                     f"IS NOT NULL, false)")
    for c in timestamps:
        parts.append(f"SELECT '{c}', {c}, 'bad_value' FROM {feed} WHERE trim({c}) <> '' AND "
                     f"({_ts(c)}) IS NULL")
    for c, n in texts.items():
        parts.append(f"SELECT '{c}', {c}, 'too_long' FROM {feed} WHERE length({c}) > {n}")
    return "\nUNION ALL ".join(parts)


_FEED_CHECKS = {
    "card_delta": _feed_checks(
        "card_delta", "c_number", ("c_number", "mob", "billing_date", "c_limit"),
        ("issue_date", "update_date", "exp_date"),
        {"full_name": 45, "email": 45, "act_flag": 20, "add_id": 10, "c_type": 10}),
    "address_delta": _feed_checks("address_delta", "add_id", (), (),
                                  {"add_id": 10, "street": 45, "ct_id": 10}),
    "cc_debit_delta": _feed_checks("cc_debit_delta", "tx_id", ("c_number", "amt_spend"),
                                   ("tx_date",), {"tx_id": 45, "category": 45, "d_status": 10}),
    "cc_paid_delta": _feed_checks("cc_paid_delta", "tx_id", ("c_number", "amt_paid"),
                                  ("tx_date",), {"tx_id": 45, "c_status": 45, "tx_type_id": 10}),
}

DELTA_FEED_VALIDATION = "\nUNION ALL ".join(
    f"SELECT '{feed}' AS feed, column_name, raw_value, problem, count(*) AS rows "
    f"FROM ({sql}) GROUP BY column_name, raw_value, problem"
    for feed, sql in _FEED_CHECKS.items())

_FEED_KEYS = {"card_delta": "c_number", "address_delta": "add_id", "cc_debit_delta": "tx_id",
              "cc_paid_delta": "tx_id"}

DUPLICATE_KEY_REPORT = "\nUNION ALL ".join(
    f"SELECT '{feed}' AS feed, trim({key}) AS key_value, count(*) AS rows, "
    f"count(DISTINCT {feed}) AS versions FROM {feed} WHERE trim({key}) <> '' "
    f"GROUP BY trim({key}) HAVING count(*) >= 2"
    for feed, key in _FEED_KEYS.items())

DISTINCT_ROWS = "SELECT DISTINCT * FROM cc_debit_delta"

LATE_TRANSACTIONS = f"""WITH {DEBIT_FEED_CTE}, {PAID_FEED_CTE}
SELECT 'debit' AS ledger, tx_id, min(tx_date) AS tx_time, count(*) AS rows FROM debit_feed
WHERE tx_id IS NOT NULL AND tx_date IS NOT NULL AND tx_id NOT IN (SELECT tx_id FROM cc_debit)
  AND tx_date < (SELECT max(tx_date) FROM cc_debit)
GROUP BY tx_id
UNION ALL
SELECT 'credit', tx_id, min(tx_date), count(*) FROM paid_feed
WHERE tx_id IS NOT NULL AND tx_date IS NOT NULL AND tx_id NOT IN (SELECT tx_id FROM cc_paid)
  AND tx_date < (SELECT max(tx_date) FROM cc_paid)
GROUP BY tx_id"""

# Card history -------------------------------------------------------------------------------

_ATTRS = "full_name, mob, email, billing_date, c_limit, act_flag, add_id, c_type"
_ATTRS_ASC = ", ".join(f"{c} ASC NULLS FIRST" for c in _ATTRS.split(", "))

CARD_VERSIONS_CTE = CARD_FEED_CTE + f""",
versions AS (
  SELECT c_number, valid_from, {_ATTRS}, min(source) AS source FROM (
    SELECT c_number, coalesce(update_date, {_EPOCH}) AS valid_from, {_ATTRS}, 0 AS source FROM card
    UNION ALL
    SELECT c_number, coalesce(update_date, {_EPOCH}), {_ATTRS}, 1 FROM card_feed
    WHERE c_number IS NOT NULL)
  GROUP BY ALL
),
card_version_history AS (
  SELECT c_number,
         CAST(row_number() OVER w AS INTEGER) AS version, valid_from,
         lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current,
         {_ATTRS}
  FROM versions
  WINDOW w AS (PARTITION BY c_number ORDER BY valid_from, source, {_ATTRS_ASC})
)"""

CARD_VERSION_HISTORY = f"WITH {CARD_VERSIONS_CTE} SELECT * FROM card_version_history"

# Every purchase against every version of its card.
SPEND_BY_DETAILS_AT_PURCHASE = f"""
WITH merged AS ({MERGE_DEBITS}), history AS ({CARD_VERSION_HISTORY}), addresses AS ({{KEYED_UPSERT}}),
purchases AS (SELECT * FROM merged WHERE upper(status) = 'SUCCESS' AND card_number IS NOT NULL AND tx_time IS NOT NULL)
SELECT h.c_number IS NOT NULL AS version_found, co.cn_name AS country, h.act_flag, count(*) AS purchases,
       count(DISTINCT p.card_number) AS cards, CAST(sum(p.amount) AS BIGINT) AS total_amount
FROM purchases p
LEFT JOIN history h ON h.c_number = p.card_number AND h.valid_from <= p.tx_time
                   AND (h.valid_to IS NULL OR h.valid_to > p.tx_time)
LEFT JOIN addresses a ON h.add_id = a.add_id
LEFT JOIN city ci ON a.ct_id = ci.ct_id
LEFT JOIN country co ON ci.cn_id = co.cn_id
GROUP BY ALL"""

CARD_STATE_AS_OF = f"""WITH {CARD_VERSIONS_CTE}
SELECT c_number, version, valid_from, {_ATTRS} FROM card_version_history
WHERE valid_from <= TIMESTAMP '2025-02-01 00:00:00'
  AND (valid_to IS NULL OR valid_to > TIMESTAMP '2025-02-01 00:00:00')"""

STALE_CARD_VERSIONS = f"""WITH {CARD_FEED_CTE}
SELECT f.c_number AS card_number, coalesce(s.update_date, {_EPOCH}) AS stored_update,
       coalesce(f.update_date, {_EPOCH}) AS feed_update, count(*) AS rows
FROM card_feed f JOIN card s ON f.c_number = s.c_number
WHERE coalesce(f.update_date, {_EPOCH}) < coalesce(s.update_date, {_EPOCH})
GROUP BY ALL"""

_CHANGE_COLS = [("card_type", False), ("full_name", False), ("contact_number", False),
                ("email", False), ("address", False), ("city", False), ("country", False),
                ("issue_date", True), ("update_date", True), ("billing_day", False),
                ("card_limit", False), ("active_flag", False)]


def _text(c: str, ts: bool) -> str:
    return f"strftime({c}, '%Y-%m-%d %H:%M:%S')" if ts else f"CAST({c} AS VARCHAR)"


CARD_FIELD_CHANGES = f"WITH {ALL_CTES}\n" + "\nUNION ALL ".join(
    f"SELECT b.card_number, '{c}' AS column_name, {_text('b.' + c, ts)} AS old_value, "
    f"{_text('a.' + c, ts)} AS new_value FROM history_cards b JOIN merged_cards a "
    f"ON b.card_number = a.card_number WHERE b.{c} IS DISTINCT FROM a.{c}"
    for c, ts in _CHANGE_COLS)

# Data quality -------------------------------------------------------------------------------

ORPHAN_TRANSACTIONS = """
SELECT 'debit' AS ledger, tx_id, c_number AS card_number, tx_date AS tx_time, amt_spend AS amount
FROM cc_debit WHERE c_number IS NOT NULL AND c_number NOT IN (SELECT c_number FROM card)
UNION ALL
SELECT 'credit', tx_id, c_number, tx_date, amt_paid
FROM cc_paid WHERE c_number IS NOT NULL AND c_number NOT IN (SELECT c_number FROM card)"""

UNRESOLVED_ADDRESSES = """
SELECT c.c_number, c.add_id,
       CASE WHEN a.add_id IS NULL THEN 'address' WHEN ci.ct_id IS NULL THEN 'city'
            ELSE 'country' END AS missing_level
FROM card c LEFT JOIN address a ON c.add_id = a.add_id
LEFT JOIN city ci ON a.ct_id = ci.ct_id LEFT JOIN country co ON ci.cn_id = co.cn_id
WHERE a.add_id IS NULL OR ci.ct_id IS NULL OR co.cn_id IS NULL"""

CARD_TYPE_LIMIT_BREACH = """
SELECT c.c_number, c.c_type, c.c_limit, t.max_limit
FROM card c JOIN card_type t ON c.c_type = t.c_type WHERE c.c_limit > t.max_limit"""

EXPIRED_ACTIVE_CARDS = """
SELECT c_number, exp_date FROM card
WHERE act_flag = 'A' AND exp_date < TIMESTAMP '2025-01-01 00:00:00'"""

DUPLICATE_TRANSACTION_IDS = f"""WITH {ALL_CTES}
SELECT 'debit' AS ledger, tx_id, count(*) AS copies, count(DISTINCT amount) AS distinct_amounts,
       count(DISTINCT status) AS distinct_statuses
FROM merged_debits GROUP BY tx_id HAVING count(*) >= 2
UNION ALL
SELECT 'credit', tx_id, count(*), count(DISTINCT amount), count(DISTINCT status)
FROM merged_credits GROUP BY tx_id HAVING count(*) >= 2"""

STATUS_TRANSITIONS = f"""WITH {ALL_CTES}
SELECT 'debit' AS ledger, tx_id, list_sort(list(DISTINCT status)) AS statuses
FROM merged_debits WHERE status IS NOT NULL GROUP BY tx_id HAVING count(DISTINCT status) >= 2
UNION ALL
SELECT 'credit', tx_id, list_sort(list(DISTINCT status))
FROM merged_credits WHERE status IS NOT NULL GROUP BY tx_id HAVING count(DISTINCT status) >= 2"""

# Spending -----------------------------------------------------------------------------------

_OK_DEBIT = "upper(d_status) = 'SUCCESS'"
_OK_PAID = "upper(c_status) = 'SUCCESS'"

DAILY_SPEND = f"""
SELECT CAST(tx_date AS DATE) AS day, count(*) AS tx_count, CAST(sum(amt_spend) AS BIGINT) AS total_amount,
       count(DISTINCT c_number) AS cards
FROM cc_debit WHERE {_OK_DEBIT} AND tx_date IS NOT NULL GROUP BY 1"""

SPEND_BY_CATEGORY = f"""
SELECT lower(trim(category)) AS category, count(*) AS tx_count,
       CAST(sum(amt_spend) AS BIGINT) AS total_amount, count(DISTINCT c_number) AS cards
FROM cc_debit WHERE {_OK_DEBIT} GROUP BY 1"""

COUNTRY_CATEGORY_SPEND = f"""
SELECT co.cn_name AS country, lower(trim(d.category)) AS category, count(*) AS tx_count,
       CAST(sum(d.amt_spend) AS BIGINT) AS total_amount
FROM cc_debit d LEFT JOIN card c ON d.c_number = c.c_number
LEFT JOIN address a ON c.add_id = a.add_id LEFT JOIN city ci ON a.ct_id = ci.ct_id
LEFT JOIN country co ON ci.cn_id = co.cn_id
WHERE upper(d.d_status) = 'SUCCESS' GROUP BY 1, 2"""

MONTHLY_CARD_STATEMENT = f"""
WITH t AS (
  SELECT c_number, CAST(date_trunc('month', tx_date) AS DATE) AS month, amt_spend AS d,
         NULL::BIGINT AS p, 1 AS dn, 0 AS pn
  FROM cc_debit WHERE {_OK_DEBIT} AND c_number IS NOT NULL AND tx_date IS NOT NULL
  UNION ALL
  SELECT c_number, CAST(date_trunc('month', tx_date) AS DATE), NULL, amt_paid, 0, 1
  FROM cc_paid WHERE {_OK_PAID} AND c_number IS NOT NULL AND tx_date IS NOT NULL)
SELECT c_number, month, CAST(coalesce(sum(d), 0) AS BIGINT) AS debit_total,
       CAST(coalesce(sum(p), 0) AS BIGINT) AS credit_total, CAST(sum(dn) AS BIGINT) AS debit_count,
       CAST(sum(pn) AS BIGINT) AS credit_count,
       CAST(coalesce(sum(d), 0) - coalesce(sum(p), 0) AS BIGINT) AS net
FROM t GROUP BY c_number, month"""

BILLING_CYCLE_STATEMENT = f"""
WITH t AS (
  SELECT c_number, CAST(tx_date AS DATE) AS day, amt_spend AS d, NULL::BIGINT AS p
  FROM cc_debit WHERE {_OK_DEBIT} AND tx_date IS NOT NULL
  UNION ALL
  SELECT c_number, CAST(tx_date AS DATE), NULL, amt_paid
  FROM cc_paid WHERE {_OK_PAID} AND tx_date IS NOT NULL),
j AS (
  SELECT t.*, c.billing_date,
         make_date(year(day), month(day), c.billing_date) AS close_this_month
  FROM t JOIN card c ON t.c_number = c.c_number WHERE c.billing_date BETWEEN 1 AND 28)
SELECT c_number,
       CASE WHEN day(day) <= billing_date THEN close_this_month
            ELSE CAST(close_this_month + INTERVAL 1 MONTH AS DATE) END AS cycle_end,
       CAST(coalesce(sum(d), 0) AS BIGINT) AS spent, CAST(coalesce(sum(p), 0) AS BIGINT) AS paid,
       CAST(coalesce(sum(d), 0) - coalesce(sum(p), 0) AS BIGINT) AS net
FROM j GROUP BY 1, 2"""

RUNNING_BALANCE = f"""
WITH t AS (
  SELECT c_number, 'debit' AS ledger, tx_id, tx_date AS tx_time, amt_spend AS amount,
         amt_spend AS signed
  FROM cc_debit WHERE {_OK_DEBIT} AND c_number IS NOT NULL AND tx_date IS NOT NULL
    AND amt_spend IS NOT NULL
  UNION ALL
  SELECT c_number, 'credit', tx_id, tx_date, amt_paid, -amt_paid
  FROM cc_paid WHERE {_OK_PAID} AND c_number IS NOT NULL AND tx_date IS NOT NULL
    AND amt_paid IS NOT NULL)
SELECT c_number, ledger, tx_id, tx_time, amount,
       CAST(sum(signed) OVER (PARTITION BY c_number ORDER BY tx_time, tx_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS balance
FROM t"""

ROLLING_30D_SPEND = f"""
WITH d AS (
  SELECT c_number, CAST(tx_date AS DATE) AS day, CAST(coalesce(sum(amt_spend), 0) AS BIGINT) AS day_total
  FROM cc_debit WHERE {_OK_DEBIT} AND c_number IS NOT NULL AND tx_date IS NOT NULL GROUP BY 1, 2)
SELECT c_number, day, day_total,
       CAST(sum(day_total) OVER (PARTITION BY c_number ORDER BY day
            RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_30d
FROM d"""

TOP_SPENDERS = f"""
WITH t AS (SELECT c_number, CAST(sum(amt_spend) AS BIGINT) AS total FROM cc_debit
           WHERE {_OK_DEBIT} AND c_number IS NOT NULL GROUP BY c_number HAVING sum(amt_spend) IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY total DESC, c_number) AS INTEGER) AS rank, c_number, total
FROM t ORDER BY total DESC, c_number LIMIT 100"""

AMOUNT_OUTLIERS = f"""
WITH r AS (SELECT * FROM cc_debit WHERE {_OK_DEBIT} AND c_number IS NOT NULL AND amt_spend IS NOT NULL),
s AS (SELECT c_number, count(*) AS n, avg(amt_spend) AS mean, stddev_pop(amt_spend) AS sd
      FROM r GROUP BY c_number HAVING count(*) >= 10 AND stddev_pop(amt_spend) > 0)
SELECT r.tx_id, r.c_number, r.amt_spend AS amount, s.mean, s.sd AS stddev,
       (r.amt_spend - s.mean) / s.sd AS z
FROM r JOIN s ON r.c_number = s.c_number WHERE abs(r.amt_spend - s.mean) / s.sd > 3"""

CARD_ACTIVITY_SPAN = """
WITH t AS (SELECT c_number, tx_date FROM cc_debit UNION ALL SELECT c_number, tx_date FROM cc_paid)
SELECT c_number, min(tx_date) AS first_tx, max(tx_date) AS last_tx, count(*) AS tx_count,
       count(DISTINCT CAST(tx_date AS DATE)) AS active_days
FROM t WHERE c_number IS NOT NULL GROUP BY c_number"""

INACTIVE_CARDS = f"""
SELECT c.c_number,
       (SELECT max(d.tx_date) FROM cc_debit d WHERE d.c_number = c.c_number AND {_OK_DEBIT}
          AND d.tx_date < TIMESTAMP '2025-01-01 00:00:00') AS last_debit
FROM card c
WHERE c.act_flag = 'A' AND NOT EXISTS (
  SELECT 1 FROM cc_debit d WHERE d.c_number = c.c_number AND {_OK_DEBIT}
    AND d.tx_date >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 90 DAYS
    AND d.tx_date < TIMESTAMP '2025-01-01 00:00:00')"""

KEYED_UPSERT = """
WITH cut AS (
  SELECT add_id, street, ct_id FROM (
    SELECT *, row_number() OVER (PARTITION BY add_id
                                 ORDER BY street DESC NULLS LAST, ct_id DESC NULLS LAST) AS rn
    FROM address_delta WHERE add_id IS NOT NULL) WHERE rn = 1)
SELECT add_id, street, ct_id FROM address WHERE add_id NOT IN (SELECT add_id FROM cut)
UNION ALL SELECT * FROM cut"""

SPEND_BY_DETAILS_AT_PURCHASE = SPEND_BY_DETAILS_AT_PURCHASE.replace("{KEYED_UPSERT}", KEYED_UPSERT)

# Keyed store, cycles and files --------------------------------------------------------------

LOAD_LOOKUPS = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows, count(DISTINCT {k}) AS distinct_keys "
    f"FROM {t} WHERE {k} IS NOT NULL"
    for t, k in (("country", "cn_id"), ("city", "ct_id"), ("card_type", "c_type"),
                 ("tx_type", "tx_type_id")))

LOAD_HISTORY = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows, count(DISTINCT {k}) AS distinct_keys "
    f"FROM {t} WHERE {k} IS NOT NULL"
    for t, k in (("address", "add_id"), ("card", "c_number"), ("cc_debit", "tx_id"),
                 ("cc_paid", "tx_id")))

_CARD_SOURCE_COLS = ("c_number, full_name, mob, email, issue_date, update_date, exp_date, "
                     "billing_date, c_limit, act_flag, add_id, c_type")
_CARD_FEED_ORDER = "update_date DESC NULLS LAST, " + ", ".join(
    f"{c} DESC NULLS LAST" for c in _CARD_SOURCE_COLS.split(", ")
    if c not in ("c_number", "update_date"))

DELTA_WRITE_BACK = f"""WITH {CARD_FEED_CTE},
cut AS (
  SELECT {_CARD_SOURCE_COLS} FROM (
    SELECT *, row_number() OVER (PARTITION BY c_number ORDER BY {_CARD_FEED_ORDER}) AS rn
    FROM card_feed WHERE c_number IS NOT NULL) WHERE rn = 1)
SELECT {_CARD_SOURCE_COLS} FROM card WHERE c_number NOT IN (SELECT c_number FROM cut)
UNION ALL SELECT * FROM cut"""

_SUMMARY = """
SELECT 'card_details' AS table_name, count(*) AS rows, CAST(sum(card_limit) AS BIGINT) AS amount_total
FROM {cards}
UNION ALL SELECT 'debit_details', count(*), CAST(sum(amount) AS BIGINT) FROM {debits}
UNION ALL SELECT 'credit_details', count(*), CAST(sum(amount) AS BIGINT) FROM {credits}
UNION ALL SELECT 'bill_report', count(*), CAST(sum(outstanding_amount) AS BIGINT) FROM report"""

HISTORY_CYCLE = (
    f"WITH {HISTORY_CTES}, "
    f"report AS ({_report('history_cards', 'stage_debit_details', 'stage_credit_details')}) "
    + _SUMMARY.format(cards="history_cards", debits="stage_debit_details",
                      credits="stage_credit_details"))

DELTA_CYCLE = (
    f"WITH {ALL_CTES}, report AS ({_report('merged_cards', 'merged_debits', 'merged_credits')}) "
    + _SUMMARY.format(cards="merged_cards", debits="merged_debits", credits="merged_credits"))

CYCLE_RESTART = DELTA_CYCLE

DELTA_CYCLE_INCREMENTAL = DELTA_CYCLE.replace("cc_debit_delta", "cc_debit_week").replace("cc_paid_delta", "cc_paid_week")

# What a warehouse holds that only ever received the later of two batches.
WITHDRAW_BATCH = DELTA_CYCLE
for _feed, _time in (("card_delta", "update_date"), ("cc_debit_delta", "tx_date"), ("cc_paid_delta", "tx_date")):
    WITHDRAW_BATCH = WITHDRAW_BATCH.replace(
        f"FROM {_feed}\n", f"FROM (SELECT * FROM {_feed} WHERE ({_ts(_time)}) >= TIMESTAMP '2025-02-15 00:00:00')\n")

_REPORT_COLS = ("card_type", "full_name", "mobile", "email", "cust_address", "billing_day",
                "card_limit", "available_limit", "outstanding_amount")

BILL_REPORT_CHANGE = (
    f"WITH {ALL_CTES}, "
    f"before AS ({_report('history_cards', 'stage_debit_details', 'stage_credit_details')}), "
    f"after AS ({_report('merged_cards', 'merged_debits', 'merged_credits')})\n"
    "SELECT coalesce(b.card_number, a.card_number) AS card_number,\n"
    "       CASE WHEN b.card_number IS NULL THEN 'added' WHEN a.card_number IS NULL THEN 'removed'"
    " ELSE 'changed' END AS change,\n"
    "       b.outstanding_amount AS old_outstanding, a.outstanding_amount AS new_outstanding\n"
    "FROM before b FULL JOIN after a ON b.card_number = a.card_number\n"
    "WHERE b.card_number IS NULL OR a.card_number IS NULL OR "
    + " OR ".join(f"b.{c} IS DISTINCT FROM a.{c}" for c in _REPORT_COLS))

EXPORT_BILL_REPORT = BILL_REPORT

CSV_EXTRACT = "SELECT ct_id, ct_name FROM city"

TEXT_TABLE_ROUNDTRIP = STAGE_CARD_DETAILS

DELTA_BATCH_SUMMARY = "\nUNION ALL ".join(
    f"SELECT '{feed}' AS feed, (SELECT count(*) FROM {feed}) AS rows_read, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {feed})) AS distinct_rows, "
    f"(SELECT count(*) FROM {feed} WHERE {staged}) AS staged_rows, "
    f"(SELECT count(*) FROM {feed} WHERE {problem}) AS problem_rows"
    for feed, staged, problem in (
        ("card_delta", f"({_long('c_number')}) IS NOT NULL", "__CARD__"),
        ("address_delta", "add_id IS NOT NULL", "__ADDRESS__"),
        ("cc_debit_delta", "tx_id IS NOT NULL", "__DEBIT__"),
        ("cc_paid_delta", "tx_id IS NOT NULL", "__PAID__")))


def _row_problem(key: str, integers: tuple, timestamps: tuple, texts: dict) -> str:
    conds = [f"({key} IS NULL OR trim({key}) = '')"]
    for c in integers:
        typ = "INTEGER" if c == "billing_date" else "BIGINT"
        conds.append(f"(trim({c}) <> '' AND NOT coalesce(regexp_full_match(trim({c}), '-?[0-9]+')"
                     f" AND TRY_CAST(trim({c}) AS {typ}) IS NOT NULL, false))")
    for c in timestamps:
        conds.append(f"(trim({c}) <> '' AND ({_ts(c)}) IS NULL)")
    for c, n in texts.items():
        conds.append(f"coalesce(length({c}) > {n}, false)")
    return " OR ".join(conds)


DELTA_BATCH_SUMMARY = (DELTA_BATCH_SUMMARY
    .replace("__CARD__", _row_problem(
        "c_number", ("c_number", "mob", "billing_date", "c_limit"),
        ("issue_date", "update_date", "exp_date"),
        {"full_name": 45, "email": 45, "act_flag": 20, "add_id": 10, "c_type": 10}))
    .replace("__ADDRESS__", _row_problem("add_id", (), (),
                                         {"add_id": 10, "street": 45, "ct_id": 10}))
    .replace("__DEBIT__", _row_problem("tx_id", ("c_number", "amt_spend"), ("tx_date",),
                                       {"tx_id": 45, "category": 45, "d_status": 10}))
    .replace("__PAID__", _row_problem("tx_id", ("c_number", "amt_paid"), ("tx_date",),
                                      {"tx_id": 45, "c_status": 45, "tx_type_id": 10})))

# Streams ------------------------------------------------------------------------------------

STREAM_CARD_MERGE = MERGE_CARDS
STREAM_DEBIT_MERGE = MERGE_DEBITS
STREAM_CREDIT_MERGE = MERGE_CREDITS

STREAM_DAILY_SPEND = f"""WITH {DEBIT_FEED_CTE},
rows AS (SELECT DISTINCT * FROM debit_feed WHERE tx_id IS NOT NULL)
SELECT CAST(tx_date AS DATE) AS day, count(*) AS tx_count, CAST(sum(amt_spend) AS BIGINT) AS total_amount
FROM rows WHERE upper(d_status) = 'SUCCESS' AND tx_date IS NOT NULL GROUP BY 1"""

STREAM_OUTSTANDING_BALANCE = f"""WITH {ALL_CTES},
d AS (SELECT card_number, CAST(sum(amount) AS BIGINT) AS total FROM merged_debits
      WHERE card_number IS NOT NULL AND upper(status) = 'SUCCESS' GROUP BY card_number),
p AS (SELECT card_number, CAST(sum(amount) AS BIGINT) AS total FROM merged_credits
      WHERE card_number IS NOT NULL AND upper(status) = 'SUCCESS' GROUP BY card_number)
SELECT coalesce(d.card_number, p.card_number) AS card_number, d.total AS debit_total,
       p.total AS credit_total, CAST(d.total - p.total AS BIGINT) AS outstanding
FROM d FULL JOIN p ON d.card_number = p.card_number"""

DELTA_ADDRESS_FALLBACK = f"""WITH {CARD_FEED_CTE},
cut AS (
  SELECT add_id, street, ct_id FROM (
    SELECT *, row_number() OVER (PARTITION BY add_id
                                 ORDER BY street DESC NULLS LAST, ct_id DESC NULLS LAST) AS rn
    FROM address_delta WHERE add_id IS NOT NULL) WHERE rn = 1),
addresses AS (
  SELECT add_id, street, ct_id FROM address WHERE add_id NOT IN (SELECT add_id FROM cut)
  UNION ALL SELECT * FROM cut)
SELECT c.c_number AS card_number, c.c_type AS card_type, c.full_name, c.mob AS contact_number,
       c.email, a.street AS address, ci.ct_name AS city, co.cn_name AS country, c.issue_date,
       c.update_date, c.billing_date AS billing_day, c.c_limit AS card_limit,
       c.act_flag AS active_flag
FROM card_feed c
LEFT JOIN addresses a ON c.add_id = a.add_id
LEFT JOIN city ci ON a.ct_id = ci.ct_id
LEFT JOIN country co ON ci.cn_id = co.cn_id
WHERE c.c_number IS NOT NULL"""

SPEND_TREND_PER_CARD = f"""
WITH m AS (
  SELECT c_number, (year(tx_date) - 2021) * 12 + month(tx_date) - 1 AS m,
         CAST(coalesce(sum(amt_spend), 0) AS DOUBLE) AS y
  FROM cc_debit WHERE {_OK_DEBIT} AND c_number IS NOT NULL AND tx_date IS NOT NULL GROUP BY 1, 2),
span AS (SELECT c_number, min(m) AS m0, max(m) AS m1 FROM m GROUP BY 1
         HAVING max(m) - min(m) + 1 >= 3),
grid AS (SELECT c_number, unnest(generate_series(m0, m1)) AS m FROM span),
series AS (SELECT g.c_number, g.m, coalesce(m.y, 0) AS y
           FROM grid g LEFT JOIN m ON g.c_number = m.c_number AND g.m = m.m)
SELECT c_number, count(*) AS months, regr_slope(y, m) AS slope, regr_intercept(y, m) AS intercept
FROM series GROUP BY c_number"""

CARD_BALANCE_AS_OF = f"""
WITH d AS (SELECT c_number AS card_number, CAST(sum(amt_spend) AS BIGINT) AS total FROM cc_debit
           WHERE {_OK_DEBIT} AND tx_date < TIMESTAMP '2024-07-01 00:00:00' GROUP BY 1),
p AS (SELECT c_number AS card_number, CAST(sum(amt_paid) AS BIGINT) AS total FROM cc_paid
      WHERE {_OK_PAID} AND tx_date < TIMESTAMP '2024-07-01 00:00:00' GROUP BY 1)
SELECT coalesce(d.card_number, p.card_number) AS card_number, d.total AS debit_total,
       p.total AS credit_total, CAST(d.total - p.total AS BIGINT) AS outstanding_amount
FROM d FULL JOIN p ON d.card_number = p.card_number
WHERE coalesce(d.card_number, p.card_number) IS NOT NULL"""

REPEATED_CHARGES = """
SELECT tx_id, c_number, tx_date, amount, previous_tx_id
FROM (SELECT tx_id, c_number, tx_date, amt_spend AS amount,
             lag(tx_id) OVER alike AS previous_tx_id, lag(tx_date) OVER alike AS previous_date
      FROM cc_debit
      WHERE upper(d_status) = 'SUCCESS' AND c_number IS NOT NULL AND tx_date IS NOT NULL
        AND amt_spend IS NOT NULL
      WINDOW alike AS (PARTITION BY c_number, amt_spend, lower(trim(category))
                       ORDER BY tx_date, tx_id))
WHERE tx_date <= previous_date + INTERVAL 24 HOUR
"""

# Debt ---------------------------------------------------------------------------------------

# Settlements are laid against single charges in day order, unlike the job's sums per age band.
RECEIVABLES_AGING = """
WITH signed AS (
  SELECT c_number, tx_date, amt_spend AS v FROM cc_debit WHERE upper(d_status) = 'SUCCESS'
  UNION ALL SELECT c_number, tx_date, -amt_paid FROM cc_paid WHERE upper(c_status) = 'SUCCESS'),
moves AS (SELECT * FROM signed WHERE c_number IS NOT NULL AND v IS NOT NULL
          AND tx_date < TIMESTAMP '2025-01-01 00:00:00'),
settled AS (SELECT c_number, sum(CASE WHEN v < 0 THEN -v ELSE 0 END) AS s FROM moves GROUP BY c_number),
charges AS (
  SELECT c_number, date_diff('day', CAST(tx_date AS DATE), DATE '2025-01-01') AS age, v,
         sum(v) OVER (PARTITION BY c_number ORDER BY tx_date ROWS UNBOUNDED PRECEDING) AS upto
  FROM moves WHERE v > 0),
rest AS (SELECT c_number, age, greatest(0, least(v, upto - s)) AS r FROM charges JOIN settled USING (c_number))
SELECT c_number, CAST(sum(r) AS BIGINT) AS outstanding,
       CAST(sum(CASE WHEN age <= 30 THEN r ELSE 0 END) AS BIGINT) AS days_1_30,
       CAST(sum(CASE WHEN age BETWEEN 31 AND 60 THEN r ELSE 0 END) AS BIGINT) AS days_31_60,
       CAST(sum(CASE WHEN age BETWEEN 61 AND 90 THEN r ELSE 0 END) AS BIGINT) AS days_61_90,
       CAST(sum(CASE WHEN age > 90 THEN r ELSE 0 END) AS BIGINT) AS days_over_90
FROM rest GROUP BY c_number HAVING sum(r) > 0"""


def _keyed_ledger(table: str, feed: str, columns: str) -> str:
    """The keyed ledger after its feed was upserted, one row per transaction id."""
    ties = ", ".join(f"{c} DESC NULLS LAST" for c in columns.split(", "))
    return f"""
  SELECT tx_id, {columns} FROM {table} WHERE tx_id NOT IN (SELECT tx_id FROM {feed} WHERE tx_id IS NOT NULL)
  UNION ALL SELECT tx_id, {columns} FROM (
    SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY {ties}) AS rn FROM {feed}
    WHERE tx_id IS NOT NULL) WHERE rn = 1"""


BALANCE_RECONCILIATION = f"""WITH {ALL_CTES},
keyed_debits AS ({_keyed_ledger('cc_debit', 'debit_feed', 'c_number, tx_date, amt_spend, category, d_status')}),
keyed_credits AS ({_keyed_ledger('cc_paid', 'paid_feed', 'c_number, tx_date, amt_paid, c_status, tx_type_id')}),
amounts AS (
  SELECT 'd' AS kind, card_number, tx_id, amount AS w, 0 AS s FROM merged_debits WHERE upper(status) = 'SUCCESS'
  UNION ALL SELECT 'd', c_number, tx_id, 0, amt_spend FROM keyed_debits WHERE upper(d_status) = 'SUCCESS'
  UNION ALL SELECT 'c', card_number, tx_id, amount, 0 FROM merged_credits WHERE upper(status) = 'SUCCESS'
  UNION ALL SELECT 'c', c_number, tx_id, 0, amt_paid FROM keyed_credits WHERE upper(c_status) = 'SUCCESS'),
transactions AS (
  SELECT kind, card_number, tx_id, coalesce(sum(w), 0) AS w, coalesce(sum(s), 0) AS s
  FROM amounts WHERE card_number IS NOT NULL GROUP BY kind, card_number, tx_id),
cards AS (
  SELECT card_number, CAST(sum(CASE WHEN kind = 'd' THEN w ELSE 0 END) AS BIGINT) AS warehouse_debits,
         CAST(sum(CASE WHEN kind = 'd' THEN s ELSE 0 END) AS BIGINT) AS source_debits,
         CAST(sum(CASE WHEN kind = 'c' THEN w ELSE 0 END) AS BIGINT) AS warehouse_credits,
         CAST(sum(CASE WHEN kind = 'c' THEN s ELSE 0 END) AS BIGINT) AS source_credits,
         count(*) FILTER (WHERE w <> s) AS transactions
  FROM transactions GROUP BY card_number)
SELECT *, (warehouse_debits - warehouse_credits) - (source_debits - source_credits) AS difference
FROM cards WHERE transactions > 0"""

RECLAIM_STORAGE = f"WITH {ALL_CTES}" + " UNION ALL ".join(
    f"SELECT '{final}' AS table_name, count(*) AS rows, count(*) AS stored_rows FROM {merged} "
    f"UNION ALL SELECT '{final}_staging', 0, 0"
    for final, merged in (("card_details", "merged_cards"), ("debit_details", "merged_debits"),
                          ("credit_details", "merged_credits")))

LIMIT_CROSSING_ALERTS = f"""WITH {ALL_CTES},
moves AS (
  SELECT card_number, tx_time, amount, status FROM merged_debits
  UNION ALL SELECT card_number, tx_time, -amount, status FROM merged_credits),
instants AS (
  SELECT card_number, tx_time, sum(amount) AS net FROM moves
  WHERE upper(status) = 'SUCCESS' AND card_number IS NOT NULL AND tx_time IS NOT NULL AND amount IS NOT NULL
  GROUP BY 1, 2),
balances AS (SELECT *, sum(net) OVER (PARTITION BY card_number ORDER BY tx_time) AS balance FROM instants)
SELECT c.c_number, tx_time, CAST(balance AS BIGINT) AS balance, c_limit
FROM balances b JOIN card c ON c.c_number = b.card_number
WHERE tx_time >= TIMESTAMP '2025-01-01 00:00:00' AND balance > c_limit AND balance - net <= c_limit"""

# Exact numbers, which the estimates must come close to.
CARD_REACH = """
SELECT co.cn_name AS country, count(DISTINCT d.c_number) AS cards
FROM cc_debit d LEFT JOIN card c ON c.c_number = d.c_number LEFT JOIN address a ON a.add_id = c.add_id
LEFT JOIN city ci ON ci.ct_id = a.ct_id LEFT JOIN country co ON co.cn_id = ci.cn_id
WHERE upper(d_status) = 'SUCCESS' AND d.c_number IS NOT NULL AND lower(trim(category)) IN ('grocery', 'fuel', 'travel')
  AND CAST(tx_date AS DATE) BETWEEN DATE '2024-03-10' AND DATE '2024-09-20'
GROUP BY ALL"""

ADDRESS_CHANGE_REFRESH = f"""
WITH addresses AS ({KEYED_UPSERT})
SELECT c.c_number AS card_number, a.street AS address, ci.ct_name AS city, co.cn_name AS country
FROM card c
LEFT JOIN address old ON old.add_id = c.add_id LEFT JOIN city oci ON oci.ct_id = old.ct_id
LEFT JOIN country oco ON oco.cn_id = oci.cn_id
LEFT JOIN addresses a ON a.add_id = c.add_id LEFT JOIN city ci ON ci.ct_id = a.ct_id
LEFT JOIN country co ON co.cn_id = ci.cn_id
WHERE a.street IS DISTINCT FROM old.street OR ci.ct_name IS DISTINCT FROM oci.ct_name
   OR co.cn_name IS DISTINCT FROM oco.cn_name"""
