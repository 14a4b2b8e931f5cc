"""Independent statements of what the jobs return, as DuckDB SQL over the stored tables
(registered as views named contributions, late_contributions and contribution_lines).

They state the same rules without Spark: exact decimals, window medians over running frames,
and positions by row_number. Tests run each one beside its Spark job and compare the rows.
"""

from medianfold.sources.records import RECORD_FIELDS

# A well-formed amount and a real MMddyyyy date, in DuckDB terms.
_AMOUNT_OK = r"coalesce(regexp_full_match(transaction_amt, '-?[0-9]+(\.[0-9]{1,2})?'), false)"
_DATE = (
    "CASE WHEN coalesce(regexp_full_match(transaction_dt, '[0-9]{8}'), false) "
    "AND substr(transaction_dt, 5, 4) <> '0000' "
    "THEN CAST(try_strptime(transaction_dt, '%m%d%Y') AS DATE) END"
)
_CLEAN = (
    "cmte_id IS NOT NULL AND cmte_id <> '' AND (other_id IS NULL OR other_id = '') AND " + _AMOUNT_OK
)
_ZIP_OK = "coalesce(length(zip_code) >= 5, false)"


def _clean_rows(table: str) -> str:
    return (
        f"SELECT seq, cmte_id, substr(zip_code, 1, 5) AS zip_code, {_DATE} AS dt, "
        f"CAST(transaction_amt AS DECIMAL(38,2)) AS amount, "
        f"CAST(round(CAST(transaction_amt AS DECIMAL(38,2)) * 100) AS BIGINT) AS cents, "
        f"{_ZIP_OK} AS zip_ok FROM {table} WHERE {_CLEAN}"
    )


def _even(x: str) -> str:
    return f"CAST(round_even({x}, 0) AS BIGINT)"


def _half_up(x: str) -> str:
    return f"CAST(sign({x}) * floor(abs({x}) + 0.5) AS BIGINT)"


_RUN = "OVER (PARTITION BY {k} ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"

PROJECT_INPUT_SQL = "SELECT seq, cmte_id, zip_code, transaction_dt, transaction_amt, other_id FROM contributions"
FILTER_INDIVIDUAL_SQL = PROJECT_INPUT_SQL + " WHERE other_id IS NULL OR other_id = ''"
FILTER_RECIPIENT_SQL = PROJECT_INPUT_SQL + " WHERE cmte_id IS NOT NULL AND cmte_id <> ''"
FILTER_AMOUNT_SQL = PROJECT_INPUT_SQL + f" WHERE {_AMOUNT_OK}"
FILTER_ZIP_SQL = PROJECT_INPUT_SQL + f" WHERE {_ZIP_OK}"
FILTER_DATE_SQL = PROJECT_INPUT_SQL + f" WHERE ({_DATE}) IS NOT NULL"

PARSE_AMOUNT_SQL = (
    f"SELECT seq, transaction_amt, CASE WHEN {_AMOUNT_OK} THEN CAST(transaction_amt AS DECIMAL(38,2)) END AS amount "
    "FROM contributions"
)
PARSE_DATE_SQL = f"SELECT seq, transaction_dt, {_DATE} AS dt FROM contributions"
ZIP_PREFIX_SQL = "SELECT seq, zip_code, substr(zip_code, 1, 5) AS zip5 FROM contributions"
FORMAT_DATE_SQL = (
    f"SELECT seq, strftime({_DATE}, '%m%d%Y') AS date_text FROM contributions WHERE ({_DATE}) IS NOT NULL"
)

CLEAN_CONTRIBUTIONS_SQL = (
    f"SELECT seq, cmte_id, zip_code, dt AS transaction_dt, amount FROM ({_clean_rows('contributions')})"
)

_REASON = (
    "CASE WHEN cmte_id IS NULL OR cmte_id = '' THEN 'no_recipient' "
    "WHEN NOT (other_id IS NULL OR other_id = '') THEN 'not_individual' "
    "WHEN transaction_amt IS NULL OR transaction_amt = '' THEN 'no_amount' "
    f"WHEN NOT {_AMOUNT_OK} THEN 'bad_amount' END"
)
REJECTED_ROWS_SQL = (
    f"SELECT seq, cmte_id, other_id, transaction_amt, reason FROM "
    f"(SELECT *, {_REASON} AS reason FROM contributions) WHERE reason IS NOT NULL"
)
CLEANING_SUMMARY_SQL = (
    f"SELECT coalesce({_REASON}, CASE WHEN {_ZIP_OK} AND ({_DATE}) IS NOT NULL THEN 'both' "
    f"WHEN {_ZIP_OK} THEN 'zip_only' WHEN ({_DATE}) IS NOT NULL THEN 'date_only' ELSE 'neither' END) AS outcome, "
    "count(*) AS rows FROM contributions GROUP BY 1"
)

_DATE_GROUPS = (
    "SELECT cmte_id, dt, strftime(dt, '%m%d%Y') AS transaction_dt, quantile_cont(cents, 0.5) / 100.0 AS med, "
    "count(*) AS num_trans, CAST(sum(amount) AS DECIMAL(38,2)) AS total_amt "
    "FROM ({src}) WHERE dt IS NOT NULL GROUP BY cmte_id, dt"
)
GROUP_COUNT_SQL = (
    f"SELECT cmte_id, transaction_dt, num_trans FROM ({_DATE_GROUPS.format(src=_clean_rows('contributions'))})"
)
GROUP_SUM_SQL = (
    f"SELECT cmte_id, transaction_dt, total_amt FROM ({_DATE_GROUPS.format(src=_clean_rows('contributions'))})"
)
GROUP_MEDIAN_SQL = (
    "SELECT cmte_id, transaction_dt, CAST(med AS DECIMAL(38,3)) AS median "
    f"FROM ({_DATE_GROUPS.format(src=_clean_rows('contributions'))})"
)
STATS_BY_RECIPIENT_DATE_SQL = (
    f"SELECT cmte_id, transaction_dt, {_even('med')} AS median, num_trans, total_amt "
    f"FROM ({_DATE_GROUPS.format(src=_clean_rows('contributions'))}) ORDER BY cmte_id, transaction_dt"
)
STATS_BY_RECIPIENT_DATE_HALF_UP_SQL = (
    f"SELECT cmte_id, transaction_dt, {_half_up('med')} AS median, num_trans, total_amt "
    f"FROM ({_DATE_GROUPS.format(src=_clean_rows('contributions'))}) ORDER BY cmte_id, transaction_dt"
)
STATS_BY_RECIPIENT_DATE_CHRONOLOGICAL_SQL = (
    f"SELECT cmte_id, transaction_dt, {_even('med')} AS median, num_trans, total_amt "
    f"FROM ({_DATE_GROUPS.format(src=_clean_rows('contributions'))}) ORDER BY cmte_id, dt"
)
SORT_RECIPIENT_DATE_SQL = (
    "SELECT cmte_id, transaction_dt, row_number() OVER (ORDER BY cmte_id, transaction_dt) AS pos "
    f"FROM ({_DATE_GROUPS.format(src=_clean_rows('contributions'))})"
)

STATS_BY_RECIPIENT_SQL = (
    f"SELECT cmte_id, {_even('quantile_cont(cents, 0.5) / 100.0')} AS median, count(*) AS num_trans, "
    f"CAST(sum(amount) AS DECIMAL(38,2)) AS total_amt FROM ({_clean_rows('contributions')}) GROUP BY cmte_id"
)
STATS_BY_ZIP_SQL = (
    f"SELECT zip_code, {_even('quantile_cont(cents, 0.5) / 100.0')} AS median, count(*) AS num_zip_trans, "
    f"CAST(sum(amount) AS DECIMAL(38,2)) AS total_zip_amt FROM ({_clean_rows('contributions')}) "
    "WHERE zip_ok GROUP BY zip_code"
)
ROUND_MEDIAN_SQL = (
    "SELECT zip_code, CAST(med AS DECIMAL(38,3)) AS median, "
    f"{_even('med')} AS med_even, {_half_up('med')} AS med_half_up FROM "
    f"(SELECT zip_code, quantile_cont(cents, 0.5) / 100.0 AS med FROM ({_clean_rows('contributions')}) "
    "WHERE zip_ok GROUP BY zip_code)"
)


def _zip_running(src: str, keys: str = "zip_code", rounding=_even) -> str:
    run = _RUN.format(k=keys)
    return (
        f"SELECT seq, cmte_id, zip_code, {rounding('med')} AS run_med, num_zip_trans, total_zip_amt FROM ("
        f"SELECT seq, cmte_id, zip_code, quantile_cont(cents, 0.5) {run} / 100.0 AS med, "
        f"count(*) {run} AS num_zip_trans, CAST(sum(amount) {run} AS DECIMAL(38,2)) AS total_zip_amt "
        f"FROM ({src}) WHERE zip_ok) ORDER BY seq"
    )


_BOTH = "(SELECT * FROM contributions UNION ALL BY NAME SELECT * FROM late_contributions)"

RUNNING_STATS_BY_ZIP_SQL = _zip_running(_clean_rows("contributions"))
RUNNING_STATS_BY_ZIP_HALF_UP_SQL = _zip_running(_clean_rows("contributions"), rounding=_half_up)
RUNNING_STATS_BY_RECIPIENT_ZIP_SQL = _zip_running(_clean_rows("contributions"), keys="cmte_id, zip_code")
RUNNING_STATS_ALL_DELIVERIES_SQL = _zip_running(_clean_rows(_BOTH))
RESUME_RUNNING_STATS_LATE_SQL = (
    f"SELECT * FROM ({_zip_running(_clean_rows(_BOTH))}) "
    "WHERE seq > (SELECT max(seq) FROM contributions) ORDER BY seq"
)
BACKFILL_ZIP_REPORT_SQL = f"""
SELECT r.*, CASE WHEN c.batch_no = 11 THEN 'inserted'
                 WHEN coalesce(bool_or(c.batch_no = 11) OVER (PARTITION BY r.zip_code ORDER BY seq), false) THEN 'updated'
                 ELSE 'unchanged' END AS change
FROM ({RUNNING_STATS_BY_ZIP_SQL}) r JOIN contributions c USING (seq) ORDER BY seq
"""
RUNNING_COUNT_SQL = (
    f"SELECT seq, zip_code, count(*) {_RUN.format(k='zip_code')} AS num_zip_trans "
    f"FROM ({_clean_rows('contributions')}) WHERE zip_ok"
)
RUNNING_SUM_SQL = (
    f"SELECT seq, zip_code, CAST(sum(amount) {_RUN.format(k='zip_code')} AS DECIMAL(38,2)) AS total_zip_amt "
    f"FROM ({_clean_rows('contributions')}) WHERE zip_ok"
)
RUNNING_MEDIAN_SQL = (
    f"SELECT seq, zip_code, CAST(quantile_cont(cents, 0.5) {_RUN.format(k='zip_code')} / 100.0 AS DECIMAL(38,3)) "
    f"AS run_med FROM ({_clean_rows('contributions')}) WHERE zip_ok"
)
RUNNING_STATS_BY_RECIPIENT_SQL = (
    f"SELECT seq, cmte_id, {_even('med')} AS run_med, num_trans, total_amt FROM ("
    f"SELECT seq, cmte_id, quantile_cont(cents, 0.5) {_RUN.format(k='cmte_id')} / 100.0 AS med, "
    f"count(*) {_RUN.format(k='cmte_id')} AS num_trans, "
    f"CAST(sum(amount) {_RUN.format(k='cmte_id')} AS DECIMAL(38,2)) AS total_amt "
    f"FROM ({_clean_rows('contributions')})) ORDER BY seq"
)
SORT_ARRIVAL_SQL = (
    f"SELECT seq, row_number() OVER (ORDER BY seq) AS pos FROM ({_clean_rows('contributions')}) WHERE zip_ok"
)
UNION_BATCHES_SQL = f"SELECT * FROM {_BOTH} ORDER BY batch_no, seq"

_LATE_GROUPS = _DATE_GROUPS.format(src=_clean_rows("late_contributions"))
UPSERT_DATE_REPORT_SQL = (
    f"SELECT a.cmte_id, a.transaction_dt, {_even('a.med')} AS median, a.num_trans, a.total_amt, "
    "CASE WHEN l.cmte_id IS NULL THEN 'unchanged' WHEN e.cmte_id IS NULL THEN 'inserted' ELSE 'updated' END "
    f"AS change FROM ({_DATE_GROUPS.format(src=_clean_rows(_BOTH))}) a "
    f"LEFT JOIN ({_DATE_GROUPS.format(src=_clean_rows('contributions'))}) e "
    "ON a.cmte_id = e.cmte_id AND a.dt = e.dt "
    f"LEFT JOIN ({_LATE_GROUPS}) l ON a.cmte_id = l.cmte_id AND a.dt = l.dt "
    "ORDER BY a.cmte_id, a.transaction_dt"
)
WRITE_BOTH_REPORTS_SQL = (
    f"SELECT 'by_zip' AS report, count(*) AS rows, CAST(coalesce(sum(total_zip_amt), 0) AS DECIMAL(38,2)) AS total "
    f"FROM ({RUNNING_STATS_BY_ZIP_SQL}) UNION ALL "
    f"SELECT 'by_date', count(*), CAST(coalesce(sum(total_amt), 0) AS DECIMAL(38,2)) "
    f"FROM ({STATS_BY_RECIPIENT_DATE_SQL})"
)

SCAN_ARRIVAL_ORDER_SQL = (
    "SELECT line_id, row_number() OVER (ORDER BY src_file, line_no) AS pos FROM contribution_lines "
    "WHERE NOT regexp_full_match(line, '\\s*')"
)

_RECORD = ", ".join(f"coalesce({name}, '')" for name in RECORD_FIELDS)
REPEATED_DELIVERIES_SQL = f"""
SELECT seq, src_file, first_seq, first_file, copy_no FROM (
    SELECT seq, src_file, first_value(seq) OVER same AS first_seq, first_value(src_file) OVER same AS first_file,
           row_number() OVER same AS copy_no
    FROM contributions WINDOW same AS (PARTITION BY {_RECORD} ORDER BY seq))
WHERE copy_no > 1"""
