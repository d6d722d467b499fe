"""Reference SQL for the jobs, written independently for DuckDB.

Each constant states in plain SQL what one job returns, over views named
after the input tables. The tests run both and compare the rows; the SQL is
a second, naive formulation (no bucketing, no broadcast, whole windows), so
agreement checks the Spark plans' tricks, not just their arithmetic.
"""

from __future__ import annotations

DIRECTION = """CASE
  WHEN caller_phone_type = 'EXTERNAL' AND (callee_phone_type = 'INTERNAL' OR callee_phone_type IS NULL) THEN 'in'
  WHEN callee_phone_type = 'EXTERNAL' AND (caller_phone_type = 'INTERNAL' OR caller_phone_type IS NULL) THEN 'out'
  WHEN caller_phone_type = 'EXTERNAL' AND callee_phone_type = 'EXTERNAL' THEN 'external'
  WHEN (caller_phone_type = 'INTERNAL' AND (callee_phone_type = 'INTERNAL' OR callee_phone_type IS NULL))
    OR (caller_phone_type IS NULL AND callee_phone_type = 'INTERNAL') THEN 'internal'
  ELSE 'other' END"""

def _directed(source: str = "call_records") -> str:
    return f"""directed AS (
  SELECT * FROM (SELECT c.*, {DIRECTION} AS call_type FROM {source} c) WHERE call_type IN ('in', 'out'))"""


DIRECTED = _directed()

DICT_MATCH = """s.tenant_name = x.tenant_name AND coalesce(s.service_name, '0') = coalesce(x.service_name, '0')
  AND x.start_time BETWEEN s.date_start AND coalesce(s.date_end, TIMESTAMP '9999-12-31 00:00:00')"""

KNOWN = ("'CALLBACK_REQUESTED','CALLER_TERMINATED','CALLEE_TERMINATED','ABANDONED','SYSTEM_DISCONNECTED',"
         "'ABANDONED_RINGING','ABANDONED_QUEUE','CLOSED_WITHOUT_REPLY','SENT','UNDEFINED','REPLIED','NO_ANSWER',"
         "'TRANSFERRED','CONFERENCED','CALLER_TRANSFERRED','CALLED_PARTY_BUSY','FORWARDED','NETWORK_BUSY',"
         "'SELF_SERVICE'")
FINAL = ("'CALLER_TERMINATED','CALLEE_TERMINATED','ABANDONED','SYSTEM_DISCONNECTED','ABANDONED_RINGING',"
         "'ABANDONED_QUEUE','CLOSED_WITHOUT_REPLY','SENT','UNDEFINED','REPLIED','NO_ANSWER','TRANSFERRED',"
         "'CALLER_TRANSFERRED','CALLED_PARTY_BUSY','FORWARDED','NETWORK_BUSY','SELF_SERVICE'")
ANSWERED = "'CALLEE_TERMINATED','CALLER_TERMINATED','CALLER_TRANSFERRED','REPLIED','SENT','TRANSFERRED','FORWARDED'"

# Directed rows, once per dictionary match and then once per target match,
# with local hour keys and d = disposition read with NULL as UNDEFINED.
def _targeted_rows(source: str = "call_records") -> str:
    return f"""WITH {_directed(source)},
enriched AS (
  SELECT x.*, s.client, s.tenant, s.service FROM directed x LEFT JOIN service_dict s ON {DICT_MATCH}),
targeted AS (
  SELECT e.*, k.sl_sec, k.sl_perc, k.lcr_perc, k.aht_sec FROM enriched e LEFT JOIN kpi_targets k
    ON k.client = e.client AND k.call_type = e.call_type AND k.media_type = e.media_type
   AND CAST(e.start_time + INTERVAL 3 HOUR AS DATE) BETWEEN CAST(k.date_start AS DATE) AND CAST(k.date_end AS DATE)),
rows AS (
  SELECT *, CAST(CAST(start_time + INTERVAL 3 HOUR AS DATE) AS TIMESTAMP) AS dt_d,
         CAST(hour(start_time + INTERVAL 3 HOUR) AS INTEGER) AS dt_n_h,
         coalesce(disposition, 'UNDEFINED') AS d,
         coalesce(disposition, 'UNDEFINED') IN ('SYSTEM_DISCONNECTED', 'UNDEFINED') AS u,
         (coalesce(disposition, 'UNDEFINED') = 'CONFERENCED' AND media_type = 'CHAT'
          AND client = 'Lumo Retail') AS x
  FROM targeted)"""


TARGETED_ROWS = _targeted_rows()

HOURLY_GROUP = "dt_d, dt_n_h, client, tenant, service, media_type, call_type"


def _hourly(measures: str, where: str = "", source: str = "call_records") -> str:
    return f"""{_targeted_rows(source)}
SELECT {HOURLY_GROUP}, {measures} FROM rows {where} GROUP BY {HOURLY_GROUP}"""


def _cnt(cond: str) -> str:
    return f"CAST(count(*) FILTER (WHERE coalesce({cond}, false)) AS BIGINT)"


ANSWERED_COND = f"(d IN ({ANSWERED}) OR (talk_time > 0 AND ((u AND coalesce(media_type, '0') <> 'EMAIL') OR x)))"

ANSWERED_HOURLY_SQL = _hourly(f"{_cnt(ANSWERED_COND)} AS answered") + \
    "\nHAVING call_type = 'in' AND media_type = 'VOICE'"

TIMING_SUMS_HOURLY_SQL = _hourly(", ".join(
    f"CAST(sum({c}_time) AS BIGINT) AS {n}" for c, n in
    [("queue", "queue"), ("pending", "pending"), ("talk", "talk"), ("hold", "hold"), ("acw", "acw")]))

TOTAL_CONTACTS_HOURLY_SQL = _hourly(f"{_cnt(f'd IN ({FINAL}) OR x')} AS total")

LOST_QUEUE_COND = "d = 'ABANDONED_QUEUE' OR ((u OR x) AND talk_time = 0 AND pending_time = 0 AND queue_time > 0)"
LOST_RING_COND = "d IN ('ABANDONED_RINGING', 'NO_ANSWER') OR ((u OR x) AND talk_time = 0 AND pending_time > 0)"
LOST_IVR_COND = "d = 'ABANDONED' OR ((u OR x) AND talk_time = 0 AND pending_time = 0 AND queue_time = 0)"
AUTODIAL_COND = "call_type = 'out' AND caller_login_id IS NULL AND talk_time = 0 AND (d = 'ABANDONED' OR u)"
MANUAL_COND = "call_type = 'out' AND caller_login_id IS NOT NULL"
SELF_SERVICE_COND = "d = 'SELF_SERVICE'"

QUEUE_RING_LOSSES_HOURLY_SQL = _hourly(f"{_cnt(LOST_QUEUE_COND)} AS lost_queue, {_cnt(LOST_RING_COND)} AS lost_ring")

IVR_OUTCOMES_HOURLY_SQL = _hourly(f"{_cnt(LOST_IVR_COND)} AS lost_ivr, {_cnt(SELF_SERVICE_COND)} AS ivr_served")

OUTBOUND_DIALS_HOURLY_SQL = _hourly(f"{_cnt(AUTODIAL_COND)} AS autodial, {_cnt(MANUAL_COND)} AS manual")

SERVICE_LEVEL_HITS_SQL = _hourly(f"{_cnt(ANSWERED_COND + ' AND queue_time + pending_time <= sl_sec')} AS sl_hits")

PLAN_MEASURES_SQL = _hourly(
    "CAST(sum(sl_perc) AS DECIMAL(38,6)) AS sl_sum, CAST(sum(lcr_perc) AS DECIMAL(38,6)) AS lcr_sum, "
    "CAST(sum(aht_sec) AS DECIMAL(38,6)) AS aht_sum, CAST(count(sl_perc) AS BIGINT) AS sl_n, "
    "CAST(count(lcr_perc) AS BIGINT) AS lcr_n, CAST(count(aht_sec) AS BIGINT) AS aht_n")

UNIQUE_CONFERENCES_SQL = f"""WITH {DIRECTED},
enriched AS (
  SELECT x.*, s.client, s.tenant, s.service FROM directed x LEFT JOIN service_dict s ON {DICT_MATCH}),
rows AS (
  SELECT *, CAST(CAST(start_time + INTERVAL 3 HOUR AS DATE) AS TIMESTAMP) AS dt_d,
         CAST(hour(start_time + INTERVAL 3 HOUR) AS INTEGER) AS dt_n_h FROM enriched)
SELECT {HOURLY_GROUP},
       CAST(count(DISTINCT CASE WHEN disposition = 'CONFERENCED' THEN global_interaction_id END) AS BIGINT)
         AS conference_unique
FROM rows GROUP BY {HOURLY_GROUP}"""

CLASSIFY_DIRECTION_SQL = f"SELECT call_id, loaded_at, {DIRECTION} AS call_type FROM call_records"

DIRECTED_CALLS_SQL = f"WITH {DIRECTED} SELECT * FROM directed"

LOCAL_CALL_TIMES_SQL = """SELECT call_id, loaded_at, start_time + INTERVAL 3 HOUR AS start_time_msk,
  start_time + INTERVAL 3 HOUR + duration * INTERVAL 1 SECOND AS end_time_msk FROM call_records"""

OPERATOR_ATTRIBUTION_SQL = f"""WITH {DIRECTED}
SELECT call_id, loaded_at, call_type,
  CASE WHEN call_type = 'in' THEN callee_login_id ELSE caller_login_id END AS operator_id FROM directed"""

REPORT_SCOPE_FILTER_SQL = f"""WITH {DIRECTED}
SELECT call_id, loaded_at, start_time, tenant_service_name, call_type FROM directed
WHERE tenant_service_name IN ('Северный Луч', 'Lumo Retail', 'Тихая Гавань')
  AND tenant_service_name NOT IN ('Тихая Гавань')
  AND CAST(start_time AS DATE) BETWEEN DATE '2023-12-01' AND DATE '2024-01-12'"""

CALENDAR_COLUMNS_SQL = """SELECT call_id, loaded_at, strftime(start_time, '%Y') AS year_txt,
  CAST(quarter(start_time) AS VARCHAR) AS quarter_txt,
  (['ЯНВАРЬ','ФЕВРАЛЬ','МАРТ','АПРЕЛЬ','МАЙ','ИЮНЬ','ИЮЛЬ','АВГУСТ','СЕНТЯБРЬ','ОКТЯБРЬ','НОЯБРЬ','ДЕКАБРЬ'])[month(start_time)]
    AS month_name,
  strftime(start_time, '%d') AS day_txt, strftime(start_time, '%H') AS hour_txt FROM call_records"""

SERVICE_TIME_SQL = """SELECT call_id, loaded_at, hold_time + pending_time + talk_time + acw_time AS service_time
FROM call_records"""

DICTIONARY_CLOSED_RANGES_SQL = """SELECT tenant_name, service_name, client, date_start,
  coalesce(date_end, TIMESTAMP '9999-12-31 00:00:00') AS date_end_closed FROM service_dict"""

FCR_WINDOW = """CASE WHEN lead(start_time) OVER (PARTITION BY from_phone, custom1
    ORDER BY start_time, call_id, loaded_at) <= start_time + INTERVAL 24 HOUR THEN 0 ELSE 1 END"""

FIRST_CONTACT_RESOLUTION_SQL = f"""WITH {DIRECTED}
SELECT call_id, loaded_at, CAST({FCR_WINDOW} AS INTEGER) AS fcr FROM directed"""

ENRICH_SERVICES_SQL = f"""SELECT x.call_id, x.loaded_at, s.client, s.tenant, s.service, s.org_name, s.covenant, s.inn,
  s.kpp, s.flag_motiv, s.flag_monitoring, s.flag_act
FROM call_records x LEFT JOIN service_dict s ON {DICT_MATCH}"""

ATTACH_TARGETS_SQL = f"""{TARGETED_ROWS}
SELECT call_id, loaded_at, client, call_type, media_type, sl_sec, sl_perc, lcr_perc, aht_sec FROM rows"""

UNMATCHED_CALLS_SQL = f"""SELECT tenant_name, service_name, CAST(count(*) AS BIGINT) AS calls,
  min(start_time) AS first_start, max(start_time) AS last_start
FROM call_records x WHERE NOT EXISTS (SELECT 1 FROM service_dict s WHERE {DICT_MATCH})
GROUP BY tenant_name, service_name"""

DICTIONARY_OVERLAPS_SQL = """WITH d AS (SELECT *, row_number() OVER () AS rid,
  coalesce(date_end, TIMESTAMP '9999-12-31 00:00:00') AS e FROM service_dict)
SELECT a.tenant_name, a.service_name, a.date_start AS date_start_a, a.date_end AS date_end_a, a.client AS client_a,
  b.date_start AS date_start_b, b.date_end AS date_end_b, b.client AS client_b
FROM d a JOIN d b ON a.tenant_name = b.tenant_name AND coalesce(a.service_name, '0') = coalesce(b.service_name, '0')
  AND a.date_start <= b.e AND b.date_start <= a.e
  AND (a.date_start, a.e, a.client, a.rid) < (b.date_start, b.e, b.client, b.rid)"""

DICTIONARY_MATCH_COUNTS_SQL = f"""WITH m AS (
  SELECT x.tenant_name, (SELECT count(*) FROM service_dict s WHERE {DICT_MATCH}) AS matches FROM call_records x)
SELECT tenant_name, CAST(matches AS BIGINT) AS matches, CAST(count(*) AS BIGINT) AS calls
FROM m GROUP BY tenant_name, matches"""

SERVICE_GRID_SQL = f"""WITH {DIRECTED}
SELECT DISTINCT CAST(date_trunc('month', start_time) AS TIMESTAMP) AS dt_m, tenant_service_name AS client,
  tenant_name_new AS tenant, service_name_new AS service, media_type, call_type FROM directed"""

FCR_MEASURES_SQL = f"""WITH {DIRECTED},
scope AS (SELECT * FROM directed WHERE tenant_service_name IN ('Северный Луч', 'Lumo Retail')
  AND CAST(start_time AS DATE) BETWEEN DATE '2023-12-01' AND DATE '2024-01-12'),
scored AS (SELECT *, {FCR_WINDOW} AS fcr FROM scope)
SELECT start_time, tenant_service_name AS client, tenant_name_new AS tenant, service_name_new AS service,
  media_type, call_type,
  CAST(coalesce(sum(fcr) FILTER (WHERE call_type = 'in' AND custom1 IS NOT NULL), 0) AS BIGINT) AS fcr_num,
  CAST(count(*) FILTER (WHERE call_type = 'in' AND custom1 IS NOT NULL
    AND coalesce(disposition, 'UNDEFINED') IN ({ANSWERED})) AS BIGINT) AS fcr_den
FROM scored GROUP BY ALL"""

STALE_SOURCES_SQL = """SELECT DISTINCT l.id_table, l.id_script, t.table_name, j.script_name, t.day_count
FROM scripts_and_tables l JOIN tables_info t ON t.id = l.id_table JOIN scripts_info j ON j.id = l.id_script
WHERE t.last_date_update > j.last_date_run"""

RESOLVE_REGISTRY_IDS_SQL = """SELECT n.table_name, CAST(count(t.id) AS BIGINT) AS matches,
  CASE WHEN count(t.id) = 1 THEN min(t.id) END AS id_table
FROM (SELECT DISTINCT table_name FROM run_errors WHERE table_name IS NOT NULL) n
LEFT JOIN tables_info t ON t.table_name = n.table_name GROUP BY n.table_name"""

ADVANCE_LAST_DATE_RUN_SQL = """SELECT j.id, j.script_name, j.customer,
  CASE WHEN j.script_name = 'calc_mart_call_detail' THEN
    (SELECT max(v) FROM (SELECT j.last_date_run AS v UNION ALL
       SELECT t.last_date_update FROM scripts_and_tables l JOIN tables_info t ON t.id = l.id_table
       WHERE l.id_script = j.id))
  ELSE j.last_date_run END AS last_date_run
FROM scripts_info j"""

REGISTER_MISSING_JOBS_SQL = """WITH wanted(script_name, table_name) AS (VALUES
  ('calc_mart_call_detail', 'call_detail'), ('calc_mart_call_detail', 'email_detail'),
  ('calc_operator_load', 'call_detail'), ('calc_report_calendar', 'chat_detail'),
  ('calc_grid_service', 'ivr_detail'))
SELECT w.script_name, w.table_name,
  NOT EXISTS (SELECT 1 FROM scripts_info j WHERE j.script_name = w.script_name) AS new_script,
  EXISTS (SELECT 1 FROM tables_info t WHERE t.table_name = w.table_name) AS table_known
FROM wanted w WHERE NOT EXISTS (
  SELECT 1 FROM scripts_and_tables l JOIN scripts_info j ON j.id = l.id_script JOIN tables_info t ON t.id = l.id_table
  WHERE j.script_name = w.script_name AND t.table_name = w.table_name)"""

MERGE_USERS_PRODUCTS_SQL = """SELECT u.id_user, u.id_products, u.name, u.age, u.sex, u.income,
  u.date_added AS date_added_x, p.name_product, p.date_added AS date_added_y
FROM users u LEFT JOIN products p ON u.id_products IS NOT DISTINCT FROM p.id_products"""

MEAN_AGE_INCOME_BY_SEX_SQL = """SELECT sex, CAST(avg(age) AS DOUBLE) AS age, CAST(avg(income) AS DOUBLE) AS income
FROM users WHERE sex IS NOT NULL GROUP BY sex"""

USER_SUMMARY_SQL = """SELECT u.sex, CAST(avg(u.age) AS DOUBLE) AS age, CAST(avg(u.income) AS DOUBLE) AS income
FROM users u LEFT JOIN products p ON u.id_products = p.id_products WHERE u.sex IS NOT NULL GROUP BY u.sex"""

USERS_CSV_ROUND_TRIP_SQL = "SELECT * FROM users"

RUN_STATUS_SQL = """SELECT s.process_key, s.id_script, j.script_name, s.date_start, s.date_end,
  s.id_status_process AS status,
  CAST((SELECT count(*) FROM run_log t WHERE t.log_type = 'table' AND t.process_key = s.process_key) AS BIGINT) AS steps,
  CAST((SELECT count(*) FROM run_log t WHERE t.log_type = 'table' AND t.process_key = s.process_key
        AND t.id_status_process = 2) AS BIGINT) AS failed_steps,
  CAST(floor((epoch_us(s.date_end) - epoch_us(s.date_start)) / 1000000.0) AS BIGINT) AS duration_s
FROM run_log s LEFT JOIN scripts_info j ON j.id = s.id_script WHERE s.log_type = 'script'"""

TABLE_RUN_STATUS_SQL = """SELECT r.id_table, t.table_name,
  CAST(count(*) FILTER (WHERE id_status_process = 3) AS BIGINT) AS done,
  CAST(count(*) FILTER (WHERE id_status_process = 2) AS BIGINT) AS failed,
  CAST(count(*) FILTER (WHERE id_status_process = 1) AS BIGINT) AS open_count,
  max(date_end) FILTER (WHERE id_status_process = 3) AS last_done_end
FROM run_log r LEFT JOIN tables_info t ON t.id = r.id_table WHERE r.log_type = 'table'
GROUP BY r.id_table, t.table_name"""

OPEN_RUNS_SQL = """SELECT s.process_key, s.id_script, s.date_start,
  CAST((SELECT count(*) FROM run_log t WHERE t.log_type = 'table' AND t.process_key = s.process_key
        AND t.id_status_process = 1) AS BIGINT) AS open_steps
FROM run_log s WHERE s.log_type = 'script' AND s.id_status_process = 1"""

ERROR_RECORDS_SQL = """SELECT e.process_key, e.log_type AS type_log,
  (SELECT CASE WHEN count(*) = 1 THEN min(l.log_id) END FROM run_log l LEFT JOIN tables_info t ON t.id = l.id_table
   WHERE l.process_key = e.process_key AND l.log_type = e.log_type
     AND (e.log_type <> 'table' OR t.table_name = e.table_name)) AS id_log,
  replace(substring(e.exception_text, 1, 10000), '''', '-') AS exception_text,
  replace(substring(e.description, 1, 255), '''', '-') AS description
FROM run_errors e"""

UNKNOWN_DISPOSITIONS_SQL = f"""SELECT disposition, CAST(count(*) AS BIGINT) AS row_count,
  min(start_time) AS first_start, max(start_time) AS last_start
FROM call_records WHERE coalesce(disposition, 'UNDEFINED') NOT IN ({KNOWN}) GROUP BY disposition"""

LATE_ARRIVALS_SQL = """SELECT CAST(start_time AS DATE) AS start_day, CAST(count(*) AS BIGINT) AS late_rows,
  CAST(max(floor((epoch_us(loaded_at) - epoch_us(start_time)) / 1000000.0)) AS BIGINT) AS max_delay_s
FROM call_records WHERE loaded_at >= CAST(CAST(start_time AS DATE) AS TIMESTAMP) + INTERVAL 3 DAY
GROUP BY 1"""

MART_KEY_CHECK_SQL = """SELECT dt_d, dt_n_h, client, tenant, service, media_type, call_type, metric_order,
  CAST(count(*) AS BIGINT) AS row_count FROM mart_history GROUP BY ALL HAVING count(*) > 1"""

NULL_TIME_PROFILE_SQL = """SELECT tenant_name, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE queue_time IS NULL) AS BIGINT) AS null_queue,
  CAST(count(*) FILTER (WHERE pending_time IS NULL) AS BIGINT) AS null_pending,
  CAST(count(*) FILTER (WHERE talk_time IS NULL) AS BIGINT) AS null_talk,
  CAST(count(*) FILTER (WHERE hold_time IS NULL) AS BIGINT) AS null_hold,
  CAST(count(*) FILTER (WHERE acw_time IS NULL) AS BIGINT) AS null_acw,
  CAST(count(*) FILTER (WHERE duration IS NULL) AS BIGINT) AS null_duration,
  CAST(count(*) FILTER (WHERE queue_time < 0 OR pending_time < 0 OR talk_time < 0 OR hold_time < 0
    OR acw_time < 0 OR duration < 0) AS BIGINT) AS negative
FROM call_records GROUP BY tenant_name"""

TOP_REPEAT_CALLERS_SQL = """SELECT * FROM (
  SELECT client, from_phone, contacts,
    CAST(row_number() OVER (PARTITION BY client ORDER BY contacts DESC, from_phone COLLATE "binary") AS INTEGER)
      AS caller_rank
  FROM (SELECT tenant_service_name AS client, from_phone, CAST(count(*) AS BIGINT) AS contacts FROM call_records
        WHERE from_phone IS NOT NULL AND tenant_service_name IS NOT NULL GROUP BY 1, 2))
WHERE caller_rank <= 10"""

DAILY_KPI_ROLLUP_SQL = """SELECT dt_d, client, metric_order, metric_name,
  CAST(sum(chisl) AS DECIMAL(38,6)) AS chisl, CAST(sum(znam) AS DECIMAL(38,6)) AS znam,
  CASE WHEN sum(znam) <> 0 THEN CAST(sum(chisl) AS DOUBLE) / CAST(sum(znam) AS DOUBLE) END AS ratio
FROM mart_history WHERE dt_d IS NOT NULL GROUP BY ALL"""

MONTHLY_KPI_ROLLUP_SQL = """SELECT CAST(date_trunc('month', dt_d) AS TIMESTAMP) AS month, client, media_type,
  call_type, metric_order, metric_name,
  CAST(sum(chisl) AS DECIMAL(38,6)) AS chisl, CAST(sum(znam) AS DECIMAL(38,6)) AS znam,
  CASE WHEN sum(znam) <> 0 THEN CAST(sum(chisl) AS DOUBLE) / CAST(sum(znam) AS DOUBLE) END AS ratio
FROM mart_history WHERE dt_d IS NOT NULL GROUP BY ALL"""

LOCAL_DAY = "CAST(start_time + INTERVAL 3 HOUR AS DATE)"

LOST_CALL_BREAKDOWN_SQL = f"""WITH {DIRECTED}, r AS (SELECT *, coalesce(disposition, 'UNDEFINED') AS d
  FROM directed WHERE call_type = 'in')
SELECT {LOCAL_DAY} AS local_day, tenant_service_name AS client, media_type,
  CAST(count(*) FILTER (WHERE d = 'ABANDONED') AS BIGINT) AS lost_ivr,
  CAST(count(*) FILTER (WHERE d = 'ABANDONED_QUEUE') AS BIGINT) AS lost_queue,
  CAST(count(*) FILTER (WHERE d IN ('ABANDONED_RINGING', 'NO_ANSWER')) AS BIGINT) AS lost_ring,
  CAST(count(*) FILTER (WHERE d IN ('CALLED_PARTY_BUSY', 'NETWORK_BUSY')) AS BIGINT) AS unreached,
  CAST(count(*) FILTER (WHERE d IN ('ABANDONED_QUEUE', 'ABANDONED_RINGING', 'NO_ANSWER', 'CALLED_PARTY_BUSY',
    'NETWORK_BUSY') AND queue_time + pending_time < 5) AS BIGINT) AS lost_short
FROM r GROUP BY ALL"""

PLAIN_ANSWERED = f"""(coalesce(disposition, 'UNDEFINED') IN ({ANSWERED})
  OR (coalesce(disposition, 'UNDEFINED') IN ('SYSTEM_DISCONNECTED', 'UNDEFINED') AND talk_time > 0
      AND coalesce(media_type, '0') <> 'EMAIL'))"""

SERVICE_LEVEL_BY_THRESHOLD_SQL = f"""WITH {DIRECTED}, r AS (SELECT * FROM directed
  WHERE call_type = 'in' AND media_type = 'VOICE' AND coalesce({PLAIN_ANSWERED}, false))
SELECT {LOCAL_DAY} AS local_day, tenant_service_name AS client, CAST(count(*) AS BIGINT) AS answered,
  CAST(count(*) FILTER (WHERE queue_time + pending_time <= 10) AS BIGINT) AS within_10,
  CAST(count(*) FILTER (WHERE queue_time + pending_time <= 20) AS BIGINT) AS within_20,
  CAST(count(*) FILTER (WHERE queue_time + pending_time <= 30) AS BIGINT) AS within_30,
  CAST(count(*) FILTER (WHERE queue_time + pending_time <= 60) AS BIGINT) AS within_60
FROM r GROUP BY ALL"""

LOST_STAGE_GAPS_SQL = f"""WITH {DIRECTED}
SELECT call_id, loaded_at, queue_time, pending_time FROM directed
WHERE coalesce(disposition, 'UNDEFINED') IN ('SYSTEM_DISCONNECTED', 'UNDEFINED') AND talk_time = 0
  AND NOT coalesce((pending_time = 0 AND queue_time = 0) OR (pending_time = 0 AND queue_time > 0)
                   OR pending_time > 0, false)"""

CHANNEL_MIX_DAILY_SQL = f"""WITH {DIRECTED}, g AS (SELECT {LOCAL_DAY} AS local_day, tenant_service_name AS client,
  media_type, CAST(count(*) AS BIGINT) AS contacts FROM directed GROUP BY ALL)
SELECT *, CAST(contacts AS DOUBLE) / sum(contacts) OVER (PARTITION BY local_day, client) AS share FROM g"""

TRANSFER_RATE_DAILY_SQL = f"""WITH {DIRECTED}, g AS (SELECT {LOCAL_DAY} AS local_day, tenant_service_name AS client,
  media_type, CAST(count(*) FILTER (WHERE coalesce({PLAIN_ANSWERED}, false)) AS BIGINT) AS answered,
  CAST(count(*) FILTER (WHERE disposition IN ('CALLER_TRANSFERRED', 'TRANSFERRED', 'FORWARDED')) AS BIGINT)
    AS transferred
  FROM directed GROUP BY ALL)
SELECT *, CASE WHEN answered <> 0 THEN CAST(transferred AS DOUBLE) / answered END AS rate FROM g"""

OPERATOR_HOURLY_LOAD_SQL = f"""WITH {DIRECTED}, r AS (SELECT *,
  CASE WHEN call_type = 'in' THEN callee_login_id ELSE caller_login_id END AS operator_id FROM directed)
SELECT CAST(date_trunc('hour', start_time + INTERVAL 3 HOUR) AS TIMESTAMP) AS dt_h, operator_id,
  CAST(count(*) AS BIGINT) AS contacts,
  CAST(count(*) FILTER (WHERE coalesce({PLAIN_ANSWERED}, false)) AS BIGINT) AS answered,
  CAST(sum(talk_time) AS BIGINT) AS talk_s
FROM r WHERE operator_id IS NOT NULL GROUP BY ALL"""

HOURLY_VOLUME_PROFILE_SQL = f"""WITH {DIRECTED}
SELECT tenant_service_name AS client, media_type, call_type,
  CAST(hour(start_time + INTERVAL 3 HOUR) AS INTEGER) AS hour_of_day, CAST(count(*) AS BIGINT) AS contacts,
  CAST(count(DISTINCT {LOCAL_DAY}) AS BIGINT) AS active_days,
  CAST(count(*) AS DOUBLE) / count(DISTINCT {LOCAL_DAY}) AS avg_per_day
FROM directed GROUP BY ALL"""

REPEAT_CONTACT_RATE_SQL = f"""WITH {DIRECTED}, s AS (SELECT *, {FCR_WINDOW} AS fcr FROM directed)
SELECT CAST(date_trunc('month', start_time) AS TIMESTAMP) AS month, tenant_service_name AS client,
  CAST(count(*) AS BIGINT) AS contacts, CAST(count(*) FILTER (WHERE fcr = 0) AS BIGINT) AS repeated,
  CAST(count(*) FILTER (WHERE fcr = 0) AS DOUBLE) / count(*) AS rate
FROM s WHERE custom1 IS NOT NULL GROUP BY ALL"""

CONTACT_CHAINS_SQL = f"""WITH {DIRECTED},
p AS (SELECT from_phone, custom1, start_time, lag(start_time) OVER (PARTITION BY from_phone, custom1
  ORDER BY start_time, call_id, loaded_at) AS prev,
  row_number() OVER (PARTITION BY from_phone, custom1 ORDER BY start_time, call_id, loaded_at) AS rn FROM directed),
c AS (SELECT *, sum(CASE WHEN prev IS NULL OR start_time > prev + INTERVAL 24 HOUR THEN 1 ELSE 0 END)
  OVER (PARTITION BY from_phone, custom1 ORDER BY rn) AS chain FROM p)
SELECT from_phone, custom1, min(start_time) AS chain_start, max(start_time) AS chain_end,
  CAST(count(*) AS BIGINT) AS contacts FROM c GROUP BY from_phone, custom1, chain"""

CLEAR_MART_WINDOW_SQL = """SELECT * FROM mart_history
WHERE dt_d IS NULL OR date_trunc('day', dt_d) < TIMESTAMP '2024-01-18 00:00:00'"""

STAGE_LOOKBACK_SNAPSHOT_SQL = "SELECT * FROM call_records WHERE start_time >= TIMESTAMP '2024-01-18 00:00:00'"

PUBLISH_MART_SQL = """SELECT * EXCLUDE (n) FROM (SELECT *, count(*) OVER (PARTITION BY dt_d, dt_n_h, client, tenant, service,
    media_type, call_type, metric_order) AS n FROM mart_history)
WHERE n = 1 AND dt_d IS NOT NULL"""

SCORE_FCR_BY_DAY_SQL = f"""WITH {DIRECTED}, ordered AS (
  SELECT call_id, loaded_at, start_time, lead(start_time) OVER (PARTITION BY from_phone, custom1
    ORDER BY start_time, call_id, loaded_at) AS following FROM directed),
scored AS (SELECT *, CASE WHEN following <= start_time + INTERVAL 24 HOUR THEN following END AS followed FROM ordered)
SELECT call_id, loaded_at, CASE WHEN CAST(followed AS DATE) = CAST(start_time AS DATE) THEN 0 ELSE 1 END AS first_fcr,
  CASE WHEN followed IS NULL THEN 1 ELSE 0 END AS fcr,
  CASE WHEN CAST(followed AS DATE) > CAST(start_time AS DATE) THEN CAST(followed AS DATE) END AS corrected_on
FROM scored"""

STALE_JOBS_DOWNSTREAM_SQL = """WITH RECURSIVE reads AS (
  SELECT DISTINCT s.id AS reader, t.id AS id_table FROM scripts_and_tables l
  JOIN scripts_info s ON s.id = l.id_script JOIN tables_info t ON t.id = l.id_table),
latest AS (SELECT id_script, process_key FROM (SELECT *, row_number() OVER (
    PARTITION BY id_script ORDER BY date_start DESC, log_id DESC) AS n
  FROM run_log WHERE log_type = 'script' AND id_status_process = 3 AND id_script IS NOT NULL) WHERE n = 1),
feeds AS (SELECT DISTINCT latest.id_script, reads.reader FROM latest
  JOIN run_log w ON w.process_key = latest.process_key AND w.log_type = 'table' JOIN reads ON reads.id_table = w.id_table),
reached AS (
  SELECT t.id AS id_table, s.id AS id_script, 1 AS distance FROM reads
  JOIN tables_info t ON t.id = reads.id_table JOIN scripts_info s ON s.id = reads.reader
  WHERE t.last_date_update > s.last_date_run
  UNION SELECT r.id_table, f.reader, r.distance + 1 FROM reached r JOIN feeds f ON f.id_script = r.id_script
  WHERE r.distance <= (SELECT count(*) FROM scripts_info))
SELECT r.id_table, t.table_name, r.id_script, s.script_name, CAST(min(distance) AS INTEGER) AS distance
FROM reached r JOIN tables_info t ON t.id = r.id_table JOIN scripts_info s ON s.id = r.id_script GROUP BY ALL"""


LOAD_CALL_RECORDS_SQL = """SELECT *, CAST(start_time AS DATE) AS start_day FROM call_records
WHERE call_id IS NOT NULL AND start_time IS NOT NULL"""

ORACLES: dict[str, str] = {
    "publish_mart": PUBLISH_MART_SQL,
    "stale_jobs_downstream": STALE_JOBS_DOWNSTREAM_SQL,
    "classify_direction": CLASSIFY_DIRECTION_SQL,
    "directed_calls": DIRECTED_CALLS_SQL,
    "local_call_times": LOCAL_CALL_TIMES_SQL,
    "operator_attribution": OPERATOR_ATTRIBUTION_SQL,
    "report_scope_filter": REPORT_SCOPE_FILTER_SQL,
    "calendar_columns": CALENDAR_COLUMNS_SQL,
    "service_time": SERVICE_TIME_SQL,
    "dictionary_closed_ranges": DICTIONARY_CLOSED_RANGES_SQL,
    "first_contact_resolution": FIRST_CONTACT_RESOLUTION_SQL,
    "service_grid": SERVICE_GRID_SQL,
    "user_summary": USER_SUMMARY_SQL,
    "load_call_records": LOAD_CALL_RECORDS_SQL,
    "stage_lookback_snapshot": STAGE_LOOKBACK_SNAPSHOT_SQL,
    "clear_mart_window": CLEAR_MART_WINDOW_SQL,
    "enrich_services": ENRICH_SERVICES_SQL,
    "attach_targets": ATTACH_TARGETS_SQL,
    "stale_sources": STALE_SOURCES_SQL,
    "register_missing_jobs": REGISTER_MISSING_JOBS_SQL,
    "resolve_registry_ids": RESOLVE_REGISTRY_IDS_SQL,
    "merge_users_products": MERGE_USERS_PRODUCTS_SQL,
    "unmatched_calls": UNMATCHED_CALLS_SQL,
    "dictionary_overlaps": DICTIONARY_OVERLAPS_SQL,
    "dictionary_match_counts": DICTIONARY_MATCH_COUNTS_SQL,
    "advance_last_date_run": ADVANCE_LAST_DATE_RUN_SQL,
    "timing_sums_hourly": TIMING_SUMS_HOURLY_SQL,
    "total_contacts_hourly": TOTAL_CONTACTS_HOURLY_SQL,
    "queue_ring_losses_hourly": QUEUE_RING_LOSSES_HOURLY_SQL,
    "ivr_outcomes_hourly": IVR_OUTCOMES_HOURLY_SQL,
    "outbound_dials_hourly": OUTBOUND_DIALS_HOURLY_SQL,
    "answered_hourly": ANSWERED_HOURLY_SQL,
    "unique_conferences": UNIQUE_CONFERENCES_SQL,
    "service_level_hits": SERVICE_LEVEL_HITS_SQL,
    "plan_measures": PLAN_MEASURES_SQL,
    "fcr_measures": FCR_MEASURES_SQL,
    "run_status": RUN_STATUS_SQL,
    "table_run_status": TABLE_RUN_STATUS_SQL,
    "error_records": ERROR_RECORDS_SQL,
    "open_runs": OPEN_RUNS_SQL,
    "unknown_dispositions": UNKNOWN_DISPOSITIONS_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "mart_key_check": MART_KEY_CHECK_SQL,
    "null_time_profile": NULL_TIME_PROFILE_SQL,
    "top_repeat_callers": TOP_REPEAT_CALLERS_SQL,
    "daily_kpi_rollup": DAILY_KPI_ROLLUP_SQL,
    "monthly_kpi_rollup": MONTHLY_KPI_ROLLUP_SQL,
    "lost_call_breakdown": LOST_CALL_BREAKDOWN_SQL,
    "service_level_by_threshold": SERVICE_LEVEL_BY_THRESHOLD_SQL,
    "lost_stage_gaps": LOST_STAGE_GAPS_SQL,
    "mean_age_income_by_sex": MEAN_AGE_INCOME_BY_SEX_SQL,
    "users_csv_round_trip": USERS_CSV_ROUND_TRIP_SQL,
    "channel_mix_daily": CHANNEL_MIX_DAILY_SQL,
    "transfer_rate_daily": TRANSFER_RATE_DAILY_SQL,
    "operator_hourly_load": OPERATOR_HOURLY_LOAD_SQL,
    "repeat_contact_rate": REPEAT_CONTACT_RATE_SQL,
    "contact_chains": CONTACT_CHAINS_SQL,
    "hourly_volume_profile": HOURLY_VOLUME_PROFILE_SQL,
}

# The mart's hourly measures, each a filtered count or a sum over the targeted rows.
LOST_SHORT_COND = ("(d IN ('ABANDONED_QUEUE', 'ABANDONED_RINGING', 'NO_ANSWER', 'CALLED_PARTY_BUSY', 'NETWORK_BUSY')"
                   " AND queue_time + pending_time < 5) OR ((u OR x) AND talk_time = 0"
                   " AND queue_time + pending_time > 0 AND queue_time + pending_time < 5)")
LOST_COND = ("d IN ('ABANDONED', 'ABANDONED_QUEUE', 'ABANDONED_RINGING', 'NO_ANSWER', 'CALLED_PARTY_BUSY',"
             " 'NETWORK_BUSY') OR ((u OR x) AND talk_time = 0)")
MEASURE_SQL = {
    "new": _cnt(f"d NOT IN ({KNOWN})"),
    "callback": _cnt("d = 'CALLBACK_REQUESTED'"),
    "conference": _cnt("d = 'CONFERENCED'"),
    "conference_unique": "CAST(count(DISTINCT CASE WHEN disposition = 'CONFERENCED' THEN global_interaction_id END)"
                         " AS BIGINT)",
    "total": _cnt(f"d IN ({FINAL}) OR x"),
    "answered": _cnt(ANSWERED_COND),
    "ivr_served": _cnt(SELF_SERVICE_COND),
    "no_reply": _cnt("d = 'CLOSED_WITHOUT_REPLY'"),
    "lost": _cnt(LOST_COND),
    "lost_ivr": _cnt(LOST_IVR_COND),
    "lost_queue": _cnt(LOST_QUEUE_COND),
    "lost_ring": _cnt(LOST_RING_COND),
    "unreached": _cnt("d IN ('CALLED_PARTY_BUSY', 'NETWORK_BUSY')"),
    "lost_short": _cnt(LOST_SHORT_COND),
    "transferred": _cnt("d IN ('CALLER_TRANSFERRED', 'TRANSFERRED', 'FORWARDED')"),
    "autodial": _cnt(AUTODIAL_COND),
    "manual": _cnt(MANUAL_COND),
    "disconnected": _cnt("u"),
    "queue": "CAST(sum(queue_time) AS BIGINT)",
    "pending": "CAST(sum(pending_time) AS BIGINT)",
    "talk": "CAST(sum(talk_time) AS BIGINT)",
    "hold": "CAST(sum(hold_time) AS BIGINT)",
    "acw": "CAST(sum(acw_time) AS BIGINT)",
    "sl_hits": _cnt(ANSWERED_COND + " AND queue_time + pending_time <= sl_sec"),
    "sl_sum": "CAST(sum(sl_perc) AS DECIMAL(38,6))",
    "lcr_sum": "CAST(sum(lcr_perc) AS DECIMAL(38,6))",
    "aht_sum": "CAST(sum(aht_sec) AS DECIMAL(38,6))",
    "sl_n": "CAST(count(sl_perc) AS BIGINT)",
    "lcr_n": "CAST(count(lcr_perc) AS BIGINT)",
    "aht_n": "CAST(count(aht_sec) AS BIGINT)",
}

def _hourly_measures(source: str = "call_records") -> str:
    return _hourly(", ".join(f"{sql} AS {name}" for name, sql in MEASURE_SQL.items()), source=source)


HOURLY_MEASURES_SQL = _hourly_measures()

_IN_ = "call_type = 'in'"
_OUT_ = "call_type = 'out'"


def _names(*rules: tuple[str, str]) -> str:
    whens = " ".join(f"WHEN {cond} THEN '{label}'" for cond, label in rules)
    return f"CASE {whens} ELSE 'NONAME' END"


# (order, type, name rule, numerator, denominator) of the mart's 22 metrics.
MART_METRICS = [
    (1, "СЕРВИСНАЯ МЕТРИКА", _names((_IN_, "SL,факт")), "sl_hits", "total + lost_ivr + ivr_served + lost_short"),
    (2, "СЕРВИСНАЯ МЕТРИКА", _names((_IN_, "SL,план")), "sl_sum * 0.01",
     "CASE WHEN sl_sum IS NOT NULL THEN sl_n END"),
    (3, "СЕРВИСНАЯ МЕТРИКА", _names((f"{_IN_} AND media_type <> 'EMAIL'", "LCR,факт")),
     "lost - lost_short - lost_ivr", "total - lost_short - lost_ivr - ivr_served"),
    (4, "СЕРВИСНАЯ МЕТРИКА", _names((f"{_IN_} AND media_type <> 'EMAIL'", "LCR,план")), "lcr_sum * 0.01",
     "CASE WHEN lcr_sum IS NOT NULL THEN lcr_n END"),
    (5, "ТАЙМИНГ", "'AHT,факт'",
     "CASE WHEN media_type = 'EMAIL' THEN talk + acw ELSE pending + talk + hold + acw END", "answered"),
    (6, "ТАЙМИНГ", "'AHT,план'", "aht_sum", "CASE WHEN aht_sum IS NOT NULL THEN aht_n END"),
    (7, "ТАЙМИНГ", _names((f"{_IN_} AND media_type IN ('VOICE', 'CHAT')", "AWT,факт")), "queue + pending",
     "total - lost_ivr - ivr_served"),
    (8, "КОЛИЧЕСТВЕННАЯ МЕТРИКА", _names(
        (f"{_IN_} AND media_type = 'VOICE'", "КОЛИЧЕСТВО ЗВОНКОВ"),
        (f"{_OUT_} AND media_type = 'VOICE'", "КОЛИЧЕСТВО ВЫЗОВОВ"),
        (f"{_IN_} AND media_type = 'CHAT'", "КОЛИЧЕСТВО ЧАТОВ/SMS"),
        (f"{_IN_} AND media_type = 'EMAIL'", "КОЛИЧЕСТВО ВХОДЯЩИЕ"),
        (f"{_OUT_} AND media_type = 'EMAIL'", "КОЛИЧЕСТВО ИСХОДЯЩИХ")), "total", "NULL"),
    (9, "КОЛИЧЕСТВЕННАЯ МЕТРИКА", _names(
        (f"{_IN_} AND media_type = 'VOICE'", "ЗАВЕРШЕНО в IVR"),
        (f"{_IN_} AND media_type = 'CHAT'", "ЗАВЕРШЕНО ЧАТОВ/SMS в IVR")), "lost_ivr", "NULL"),
    (10, "КОЛИЧЕСТВЕННАЯ МЕТРИКА", _names(
        (f"{_IN_} AND media_type = 'VOICE'", "ОБРАБОТАНО в IVR"),
        (f"{_IN_} AND media_type = 'CHAT'", "ОБРАБОТАНО ЧАТ-БОТОМ")), "ivr_served", "NULL"),
    (11, "КОЛИЧЕСТВЕННАЯ МЕТРИКА", _names(
        (f"{_IN_} AND media_type = 'VOICE'", "ПОСТУПИЛО ЗВОНКОВ"),
        (f"{_IN_} AND media_type = 'CHAT'", "ПОСТУПИЛО ЧАТОВ/SMS")), "total - lost_ivr - ivr_served", "NULL"),
    (12, "КОЛИЧЕСТВЕННАЯ МЕТРИКА", _names(
        (f"{_IN_} AND media_type = 'VOICE'", "ПРИНЯТЫЕ"),
        (f"{_OUT_} AND media_type = 'VOICE'", "КОЛИЧЕСТВО ДОЗВОНОВ (руч.)"),
        (f"{_IN_} AND media_type = 'CHAT'", "ПРИНЯТЫЕ ЧАТЫ/SMS"),
        (f"{_IN_} AND media_type = 'EMAIL'", "ОБРАБОТАНО")), "answered", "NULL"),
    (13, "КОЛИЧЕСТВЕННАЯ МЕТРИКА", _names((f"{_IN_} AND media_type IN ('VOICE', 'CHAT')", "КОЛИЧЕСТВО ПОТЕРЯННЫХ")),
     "lost_queue + lost_ring + unreached", "NULL"),
    (14, "КОЛИЧЕСТВЕННАЯ МЕТРИКА", _names((f"{_IN_} AND media_type IN ('VOICE', 'CHAT')", "потеряны в QUEUE")),
     "lost_queue", "NULL"),
    (15, "КОЛИЧЕСТВЕННАЯ МЕТРИКА", _names((f"{_IN_} AND media_type IN ('VOICE', 'CHAT')", "потеряны в RING")),
     "lost_ring", "NULL"),
    (16, "КОЛИЧЕСТВЕННАЯ МЕТРИКА", _names((f"{_IN_} AND media_type IN ('VOICE', 'CHAT')", "недозвоны")),
     "unreached", "NULL"),
    (17, "КОЛИЧЕСТВЕННАЯ МЕТРИКА", _names((f"{_IN_} AND media_type IN ('VOICE', 'CHAT')",
                                           "Количество коротких потерянных(<5 сек)")), "lost_short", "NULL"),
    (18, "КОЛИЧЕСТВЕННАЯ МЕТРИКА", _names((f"{_IN_} AND media_type = 'VOICE'", "ЗАПРОШЕН CALLBACK")),
     "callback", "NULL"),
    (19, "КОЛИЧЕСТВЕННАЯ МЕТРИКА", _names(("media_type IN ('VOICE', 'CHAT')", "переведено"),
                                          ("media_type = 'EMAIL'", "перенаправлено")), "transferred", "NULL"),
    (20, "КОЛИЧЕСТВЕННАЯ МЕТРИКА", _names((f"{_IN_} AND media_type = 'EMAIL'", "ЗАКРЫТО БЕЗ ОТВЕТА")),
     "no_reply", "NULL"),
    (21, "КОЛИЧЕСТВЕННАЯ МЕТРИКА", _names((f"{_IN_} AND media_type = 'EMAIL'", "НЕ РАСПРЕДЕЛЕНО")),
     "disconnected", "NULL"),
    (22, "КОЛИЧЕСТВЕННАЯ МЕТРИКА", _names((f"{_OUT_} AND media_type = 'VOICE'", "КОЛИЧЕСТВО АВТОДОЗВОНОВ")),
     "autodial", "NULL"),
]


def _mart_branch(order: int, kind: str, name: str, num: str, den: str) -> str:
    return (f"SELECT {HOURLY_GROUP}, CAST({order} AS INTEGER) AS metric_order, '{kind}' AS metric_type, "
            f"{name} AS metric_name, CAST({num} AS DECIMAL(38,6)) AS chisl, CAST({den} AS DECIMAL(38,6)) AS znam "
            "FROM measures")


def mart_sql(source: str = "call_records") -> str:
    """The mart over the rows of `source` (a table name or a parenthesised query)."""
    return (_hourly_measures(source).replace("\nSELECT ", ",\nmeasures AS (SELECT ", 1)
            + ")\nSELECT * FROM (\n" + "\nUNION ALL\n".join(_mart_branch(*m) for m in MART_METRICS)
            + "\n) WHERE metric_name <> 'NONAME'")


KPI_MART_SQL = mart_sql()

# Callback requests and the first answered contact of the same number strictly after each.
CALLBACK_FOLLOWUP_SQL = f"""WITH {DIRECTED},
r AS (SELECT *, coalesce(disposition, 'UNDEFINED') AS d,
  coalesce(disposition, 'UNDEFINED') IN ('SYSTEM_DISCONNECTED', 'UNDEFINED') AS u FROM directed),
a AS (SELECT from_phone, start_time FROM r
  WHERE d IN ({ANSWERED}) OR (talk_time > 0 AND u AND coalesce(media_type, '0') <> 'EMAIL')),
q AS (SELECT call_id, loaded_at, start_time, tenant_service_name AS client, media_type, call_type, from_phone,
  (SELECT min(a.start_time) FROM a WHERE a.from_phone = r.from_phone AND a.start_time > r.start_time) AS reached_at
  FROM r WHERE disposition = 'CALLBACK_REQUESTED')
SELECT *, CAST(floor(date_diff('microsecond', start_time, reached_at) / 1000000) AS BIGINT) AS followup_s,
  CASE WHEN reached_at <= start_time + INTERVAL 24 HOUR THEN 1 ELSE 0 END AS reached_in_time FROM q"""

# The fresh mart and the stored mart summed side by side per day, client and metric.
MART_VS_HISTORY_DIFF_SQL = ("WITH fresh AS (" + KPI_MART_SQL + "),\n"
                            """both_sides AS (
  SELECT 'fresh' AS side, dt_d, client, metric_order, metric_name, chisl, znam FROM fresh
  UNION ALL
  SELECT 'stored', dt_d, client, metric_order, metric_name, chisl, znam FROM mart_history),
g AS (SELECT dt_d, client, metric_order, metric_name,
  CAST(count(*) FILTER (WHERE side = 'fresh') AS BIGINT) AS fresh_rows,
  CAST(count(*) FILTER (WHERE side = 'stored') AS BIGINT) AS stored_rows,
  CAST(sum(chisl) FILTER (WHERE side = 'fresh') AS DECIMAL(38,6)) AS fresh_chisl,
  CAST(sum(chisl) FILTER (WHERE side = 'stored') AS DECIMAL(38,6)) AS stored_chisl,
  CAST(sum(znam) FILTER (WHERE side = 'fresh') AS DECIMAL(38,6)) AS fresh_znam,
  CAST(sum(znam) FILTER (WHERE side = 'stored') AS DECIMAL(38,6)) AS stored_znam
  FROM both_sides GROUP BY ALL)
SELECT *, CAST(coalesce(fresh_chisl, 0) - coalesce(stored_chisl, 0) AS DECIMAL(38,6)) AS chisl_diff,
  CAST(coalesce(fresh_znam, 0) - coalesce(stored_znam, 0) AS DECIMAL(38,6)) AS znam_diff,
  CASE WHEN stored_rows = 0 THEN 'only_fresh' WHEN fresh_rows = 0 THEN 'only_stored'
    WHEN fresh_rows = stored_rows AND fresh_chisl IS NOT DISTINCT FROM stored_chisl
      AND fresh_znam IS NOT DISTINCT FROM stored_znam THEN 'same' ELSE 'changed' END AS status
FROM g""")

# A refresh with as_of 2024-01-20 12:00 and the source's two look-back days: stored mart rows before
# 2024-01-18 (or with no day), plus the mart rebuilt from calls starting from 2024-01-17 21:00 stored time.
REFRESH_MART_SQL = ("SELECT * FROM mart_history WHERE dt_d IS NULL OR date_trunc('day', dt_d) < "
                    "TIMESTAMP '2024-01-18 00:00:00'\nUNION ALL\nSELECT * FROM (" + mart_sql(
                        "(SELECT * FROM call_records WHERE start_time >= TIMESTAMP '2024-01-17 21:00:00')") + ")")

_RATIO = "CASE WHEN sum(znam) FILTER (WHERE metric_order = {o}) <> 0 THEN CAST(sum(chisl) FILTER (WHERE metric_order = {o}) AS DOUBLE) / CAST(sum(znam) FILTER (WHERE metric_order = {o}) AS DOUBLE) END"
KPI_PLAN_VS_ACTUAL_SQL = ("WITH mart AS (" + KPI_MART_SQL.replace(
    "total + lost_ivr + ivr_served + lost_short", "total - lost_ivr - ivr_served - lost_short") + "),\nm AS (SELECT CAST(date_trunc('month', dt_d) AS TIMESTAMP)"
                          " AS month, client, media_type, "
                          + ", ".join(_RATIO.format(o=o) + f" AS {n}" for o, n in
                                      [(1, "sl_fact"), (2, "sl_plan"), (3, "lcr_fact"), (4, "lcr_plan"),
                                       (5, "aht_fact"), (6, "aht_plan")])
                          + " FROM mart WHERE metric_order BETWEEN 1 AND 6 AND dt_d IS NOT NULL GROUP BY ALL)\n"
                          "SELECT *, sl_fact - sl_plan AS sl_gap, lcr_fact - lcr_plan AS lcr_gap,"
                          " aht_fact - aht_plan AS aht_gap FROM m")

# The report: scoped directed contacts, FCR over the scope, measures per start timestamp and the
# stored names, and eight slots with calendar texts (NONAME rows kept).
REPORT_ROWS = f"""WITH {DIRECTED},
scope AS (SELECT * FROM directed WHERE tenant_service_name IN ('Северный Луч', 'Lumo Retail')
  AND CAST(start_time AS DATE) BETWEEN DATE '2023-12-01' AND DATE '2024-01-12'),
rows AS (SELECT *, {FCR_WINDOW} AS fcr, coalesce(disposition, 'UNDEFINED') AS d,
  coalesce(disposition, 'UNDEFINED') IN ('SYSTEM_DISCONNECTED', 'UNDEFINED') AS u, false AS x,
  tenant_service_name AS client, tenant_name_new AS tenant, service_name_new AS service FROM scope)"""

REPORT_GROUP = "start_time, client, tenant, service, media_type, call_type"
REPORT_MEASURE_SQL = {k: v for k, v in MEASURE_SQL.items() if k not in (
    "sl_hits", "sl_sum", "lcr_sum", "aht_sum", "sl_n", "lcr_n", "aht_n")}
REPORT_MEASURE_SQL.update({
    "duration": "CAST(sum(duration) AS BIGINT)",
    "service_time": "CAST(sum(hold_time + pending_time + talk_time + acw_time) AS BIGINT)",
    "fcr_num": "CAST(coalesce(sum(fcr) FILTER (WHERE call_type = 'in' AND custom1 IS NOT NULL), 0) AS BIGINT)",
    "fcr_den": f"CAST(count(*) FILTER (WHERE call_type = 'in' AND custom1 IS NOT NULL AND d IN ({ANSWERED}))"
               " AS BIGINT)",
})
# The report's flags have no conference-chat rule, so its answered count differs from the mart's.
REPORT_MEASURE_SQL["answered"] = _cnt(f"d IN ({ANSWERED}) OR (talk_time > 0 AND u AND coalesce(media_type, '0')"
                                      " <> 'EMAIL')")

REPORT_MEASURES_SQL = (f"{REPORT_ROWS}\nSELECT {REPORT_GROUP}, "
                       + ", ".join(f"{sql} AS {name}" for name, sql in REPORT_MEASURE_SQL.items())
                       + f" FROM rows GROUP BY {REPORT_GROUP}")

_AHT_APPLIES = "media_type = 'VOICE' OR (call_type = 'in' AND media_type IN ('EMAIL', 'CHAT'))"
REPORT_SLOTS = [
    (1, "СЕРВИСНАЯ МЕТРИКА", _names((_IN_, "SL")), "NULL", "total - lost_ivr - ivr_served - lost_short"),
    (2, "СЕРВИСНАЯ МЕТРИКА", _names((_IN_, "SL_PLAN")), "NULL", "NULL"),
    (3, "СЕРВИСНАЯ МЕТРИКА", _names((f"{_IN_} AND media_type <> 'EMAIL'", "LCR")),
     "lost - lost_short - lost_ivr", "total - lost_short - lost_ivr - ivr_served"),
    (4, "СЕРВИСНАЯ МЕТРИКА", "CAST(NULL AS VARCHAR)", "NULL", "NULL"),
    (5, "СЕРВИСНАЯ МЕТРИКА", _names((f"{_IN_} AND media_type = 'VOICE'", "FCR")), "NULL", "NULL"),
    (6, "ТАЙМИНГ", _names((_AHT_APPLIES, "AHT")), "talk + pending + hold + acw", "answered"),
    (7, "ТАЙМИНГ", _names((_AHT_APPLIES, "AHT_PLAN")), "NULL", "NULL"),
    (8, "ТАЙМИНГ", _names((f"{_IN_} AND media_type = 'VOICE'", "AWT")), "queue + pending",
     "total - lost_ivr - ivr_served"),
]
CALENDAR = ("strftime(start_time, '%Y') AS year_txt, CAST(quarter(start_time) AS VARCHAR) AS quarter_txt, "
            "(['ЯНВАРЬ','ФЕВРАЛЬ','МАРТ','АПРЕЛЬ','МАЙ','ИЮНЬ','ИЮЛЬ','АВГУСТ','СЕНТЯБРЬ','ОКТЯБРЬ','НОЯБРЬ',"
            "'ДЕКАБРЬ'])[month(start_time)] AS month_name, strftime(start_time, '%d') AS day_txt, "
            "strftime(start_time, '%H') AS hour_txt")


def _report_branch(order: int, kind: str, name: str, num: str, den: str) -> str:
    return (f"SELECT start_time, {CALENDAR}, tenant, client, service, media_type, call_type, '{kind}' AS metric_type,"
            f" {name} AS metric_name, CAST({num} AS BIGINT) AS chisl, CAST({den} AS BIGINT) AS znam,"
            f" '{order}' AS metric_order, fcr_num, fcr_den FROM measures")


KPI_REPORT_SQL = (REPORT_MEASURES_SQL.replace("\nSELECT ", ",\nmeasures AS (SELECT ", 1)
                  + ")\n" + "\nUNION ALL\n".join(_report_branch(*s) for s in REPORT_SLOTS))

ORACLES.update({
    "hourly_measures": HOURLY_MEASURES_SQL,
    "kpi_mart": KPI_MART_SQL,
    "refresh_mart": REFRESH_MART_SQL,
    "kpi_plan_vs_actual": KPI_PLAN_VS_ACTUAL_SQL,
    "mart_vs_history_diff": MART_VS_HISTORY_DIFF_SQL,
    "callback_followup": CALLBACK_FOLLOWUP_SQL,
    "mart_metrics": KPI_MART_SQL,
    "sorted_mart": "SELECT * FROM mart_history ORDER BY dt_d NULLS LAST, dt_n_h NULLS LAST, client NULLS LAST,"
                   " tenant NULLS LAST, service NULLS LAST, media_type NULLS LAST, call_type NULLS LAST, metric_order NULLS LAST",
    "report_measures": REPORT_MEASURES_SQL,
    "kpi_report": KPI_REPORT_SQL,
    "report_metrics": f"SELECT * EXCLUDE (fcr_num, fcr_den) FROM ({KPI_REPORT_SQL})",
})

OPERATOR_ANSWER_RATE_HOURLY_SQL = f"""WITH {DIRECTED},
handled AS (SELECT *, CASE call_type WHEN 'in' THEN callee_login_id ELSE caller_login_id END AS operator_id FROM directed)
SELECT CAST(date_trunc('hour', start_time + INTERVAL 3 HOUR) AS TIMESTAMP) AS dt_h, operator_id, count(*) AS contacts,
  avg(CASE WHEN disposition IN ({ANSWERED}) OR (coalesce(disposition, 'UNDEFINED') IN ('SYSTEM_DISCONNECTED', 'UNDEFINED')
    AND talk_time > 0 AND media_type IS DISTINCT FROM 'EMAIL') THEN 1.0 ELSE 0.0 END) AS answer_rate
FROM handled WHERE operator_id IS NOT NULL GROUP BY ALL"""

CONTACT_REASONS_MONTHLY_SQL = fr"""WITH {DIRECTED},
topics AS (
  SELECT CAST(date_trunc('month', start_time + INTERVAL 3 HOUR) AS TIMESTAMP) AS month, tenant_service_name AS client,
    trim(regexp_replace(lower(custom1), '[\s\x0B\x{{85}}\x{{A0}}\x{{1680}}\x{{2000}}-\x{{200A}}\x{{2028}}\x{{2029}}\x{{202F}}\x{{205F}}\x{{3000}}]+',
                        ' ', 'g')) AS topic FROM directed)
SELECT month, client, topic, count(*) AS contacts, count(*) / sum(count(*)) OVER (PARTITION BY month, client) AS share
FROM topics WHERE topic <> '' GROUP BY month, client, topic"""

OPERATOR_LOAD_ON_DUTY_SQL = f"""WITH {DIRECTED},
attributed AS (
  SELECT CAST(start_time + INTERVAL 3 HOUR AS DATE) AS local_day, talk_time,
    CASE call_type WHEN 'in' THEN callee_login_id ELSE caller_login_id END AS operator_id FROM directed),
handled AS (
  SELECT local_day, operator_id, count(*) AS contacts, CAST(sum(talk_time) AS BIGINT) AS talk_s
  FROM attributed WHERE operator_id IS NOT NULL GROUP BY local_day, operator_id),
shifts AS (
  SELECT operator_id, date_start + INTERVAL 3 HOUR AS a, date_end + INTERVAL 3 HOUR AS b FROM operator_shifts
  WHERE operator_id IS NOT NULL AND date_end > date_start),
islands AS (
  SELECT *, CASE WHEN a <= max(b) OVER (PARTITION BY operator_id ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    THEN 0 ELSE 1 END AS is_new FROM shifts),
numbered AS (SELECT *, sum(is_new) OVER (PARTITION BY operator_id ORDER BY a, b ROWS UNBOUNDED PRECEDING) AS island FROM islands),
merged AS (SELECT operator_id, min(a) AS a, max(b) AS b FROM numbered GROUP BY operator_id, island),
days AS (SELECT *, unnest(generate_series(date_trunc('day', a), date_trunc('day', b), INTERVAL 1 DAY)) AS d FROM merged),
duty AS (
  SELECT operator_id, CAST(d AS DATE) AS local_day,
    sum(epoch_us(least(b, d + INTERVAL 1 DAY)) - epoch_us(greatest(a, CAST(d AS TIMESTAMP)))) / 3.6e9 AS hours
  FROM days WHERE b > d GROUP BY ALL)
SELECT coalesce(h.local_day, u.local_day) AS local_day, coalesce(h.operator_id, u.operator_id) AS operator_id,
  coalesce(contacts, 0) AS contacts, talk_s, coalesce(hours, 0) AS duty_hours, coalesce(contacts, 0) / hours AS contacts_per_hour,
  talk_s / (3600 * hours) AS talk_share
FROM handled h FULL JOIN duty u ON h.operator_id = u.operator_id AND h.local_day = u.local_day"""

PEAK_CONCURRENT_CALLS_SQL = """WITH newest AS (
  SELECT tenant_name, media_type, duration, start_time AS a, start_time + to_seconds(duration) AS b FROM (
    SELECT *, row_number() OVER (PARTITION BY call_id ORDER BY loaded_at DESC) AS rn FROM call_records) WHERE rn = 1),
voice AS (SELECT * FROM newest WHERE media_type = 'VOICE' AND duration > 0),
busy AS (
  SELECT x.tenant_name, x.a + INTERVAL 3 HOUR AS top, count(*) AS n
  FROM (SELECT DISTINCT tenant_name, a FROM voice) x JOIN voice y
    ON x.tenant_name IS NOT DISTINCT FROM y.tenant_name AND y.a <= x.a AND y.b > x.a GROUP BY ALL)
SELECT CAST(top AS DATE) AS local_day, tenant_name, n AS peak_calls, top AS peak_time FROM busy
QUALIFY row_number() OVER (PARTITION BY CAST(top AS DATE), tenant_name ORDER BY n DESC, top) = 1"""

RESTATE_SERVICE_NAMES_SQL = f"""WITH x AS (SELECT *, row_number() OVER () AS rid FROM call_records),
matches AS (
  SELECT x.rid, count(*) AS n, min(s.client) AS client, min(s.tenant) AS tenant, min(s.service) AS service
  FROM x JOIN service_dict s ON {DICT_MATCH} GROUP BY x.rid)
SELECT x.* EXCLUDE (rid) REPLACE (
  CASE WHEN n = 1 THEN m.client ELSE tenant_service_name END AS tenant_service_name,
  CASE WHEN n = 1 THEN m.tenant ELSE tenant_name_new END AS tenant_name_new,
  CASE WHEN n = 1 THEN m.service ELSE service_name_new END AS service_name_new)
FROM x LEFT JOIN matches m USING (rid)"""

FAIL_TIMED_OUT_RUNS_SQL = """WITH late AS (
  SELECT process_key FROM run_log
  WHERE log_type = 'script' AND id_status_process = 1 AND date_start < TIMESTAMP '2024-01-20 11:10:00'),
marked AS (SELECT *, process_key IN (FROM late) AND id_status_process = 1 AS hit FROM run_log)
SELECT * EXCLUDE (hit) REPLACE (
  CASE WHEN hit THEN TIMESTAMP '2024-01-20 12:00:00' ELSE date_end END AS date_end,
  CAST(CASE WHEN hit THEN 2 ELSE id_status_process END AS INTEGER) AS id_status_process) FROM marked"""

ORACLES.update({
    "operator_answer_rate_hourly": OPERATOR_ANSWER_RATE_HOURLY_SQL,
    "contact_reasons_monthly": CONTACT_REASONS_MONTHLY_SQL,
    "operator_load_on_duty": OPERATOR_LOAD_ON_DUTY_SQL,
    "peak_concurrent_calls": PEAK_CONCURRENT_CALLS_SQL,
    "restate_service_names": RESTATE_SERVICE_NAMES_SQL,
    "fail_timed_out_runs": FAIL_TIMED_OUT_RUNS_SQL,
})
