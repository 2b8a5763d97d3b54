"""Reference SQL (DuckDB dialect) for the ready-made jobs.

Each constant states, in plain SQL over the base tables, what one job
returns; the test suite runs it in DuckDB and compares it with the Spark
job. Timestamps are returned as UTC wall times without a zone.
"""

# Typed feed: strict dates, UTC instants, NaN amounts as NULL.
TYPED_EVENTS_CTE = r"""
typed_text AS (
  SELECT *,
    regexp_extract(business_date, '^[\x00-\x20\x7F]*(\d{4}-\d{2}-\d{2})[\x00-\x20\x7F]*$', 1) AS bd_text,
    regexp_extract(ingested_at, '^[\x00-\x20\x7F]*(\d{4}-\d{2}-\d{2}[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?[\x00-\x20\x7F]*$', 1) AS ts_wall,
    regexp_extract(ingested_at, '^[\x00-\x20\x7F]*(\d{4}-\d{2}-\d{2}[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?[\x00-\x20\x7F]*$', 2) AS ts_zone
  FROM order_events
),
raw_typed AS (
  SELECT *,
    CASE WHEN isnan(amount) THEN NULL ELSE amount END AS typed_amount,
    TRY_CAST(NULLIF(bd_text, '') AS DATE) AS typed_business_date,
    CASE WHEN ts_wall = '' THEN NULL ELSE
      TRY_CAST(ts_wall || CASE WHEN ts_zone IN ('', 'Z') THEN '+00:00' ELSE ts_zone END AS TIMESTAMPTZ)
        AT TIME ZONE 'UTC' END AS typed_ingested_at
  FROM typed_text
),
typed AS (
  SELECT event_id, order_id, customer_id, status, typed_amount AS amount,
    typed_business_date AS business_date, typed_ingested_at AS ingested_at, source_file
  FROM raw_typed
)"""

DEDUP_CTE = r"""
dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY
      ingested_at DESC NULLS LAST, order_id DESC NULLS LAST, customer_id DESC NULLS LAST,
      status COLLATE "binary" DESC NULLS LAST, amount DESC NULLS LAST, business_date DESC NULLS LAST,
      source_file COLLATE "binary" DESC NULLS LAST) AS rn
    FROM {source}) WHERE rn = 1
)"""

LATEST_CTE = r"""
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, business_date ORDER BY
      ingested_at DESC NULLS LAST, event_id DESC NULLS LAST) AS rn
    FROM dedup) WHERE rn = 1
)"""

MART_SELECT = r"""
SELECT business_date, status,
  count(DISTINCT order_id) AS orders_count,
  count(DISTINCT customer_id) AS customers_count,
  CAST(round(sum(CAST(amount AS DECIMAL(28,4))), 2) AS DOUBLE) AS total_amount
FROM {source} GROUP BY business_date, status"""

WINDOW_FILTER = (
    "(business_date BETWEEN DATE '{start}' AND DATE '{end}') OR "
    "(ingested_at >= TIMESTAMP '{start} 00:00:00' AND ingested_at < TIMESTAMP '{end}' + INTERVAL 1 DAY)"
)


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"


def pipeline_ctes(source: str = "typed") -> str:
    return _with(TYPED_EVENTS_CTE, DEDUP_CTE.format(source=source), LATEST_CTE)


NORMALIZE_EVENTS_SQL = _with(TYPED_EVENTS_CTE) + "SELECT * FROM typed"

SAMPLE_WINDOW = {"start": "2025-04-13", "end": "2025-04-15"}

BUSINESS_WINDOW_SQL = (
    _with(TYPED_EVENTS_CTE) + "SELECT * FROM typed WHERE business_date BETWEEN DATE '2025-04-13' AND DATE '2025-04-15'"
)

INGESTION_WINDOW_SQL = _with(TYPED_EVENTS_CTE) + (
    "SELECT * FROM typed WHERE ingested_at >= TIMESTAMP '2025-04-13 00:00:00' "
    "AND ingested_at < TIMESTAMP '2025-04-16 00:00:00'"
)

LOOKBACK_SCAN_SQL = _with(TYPED_EVENTS_CTE) + "SELECT * FROM typed WHERE " + WINDOW_FILTER.format(**SAMPLE_WINDOW)

DEDUP_EVENTS_SQL = pipeline_ctes() + "SELECT * FROM dedup"

LATEST_ORDER_STATE_SQL = pipeline_ctes() + "SELECT * FROM latest"

FULL_HISTORY_MART_SQL = pipeline_ctes() + MART_SELECT.format(source="latest")

WINDOW_MART_SQL = (
    _with(
        TYPED_EVENTS_CTE,
        "scan AS (SELECT * FROM typed WHERE " + WINDOW_FILTER.format(**SAMPLE_WINDOW) + ")",
        DEDUP_CTE.format(source="scan"),
        LATEST_CTE,
    )
    + MART_SELECT.format(source="latest")
)

AFFECTED_DATES_SQL = _with(
    TYPED_EVENTS_CTE, "scan AS (SELECT * FROM typed WHERE " + WINDOW_FILTER.format(**SAMPLE_WINDOW) + ")"
) + (
    "SELECT DISTINCT business_date FROM ("
    " SELECT t.business_date FROM typed t WHERE EXISTS"
    " (SELECT 1 FROM scan s WHERE s.event_id IS NOT DISTINCT FROM t.event_id)"
    " UNION ALL SELECT unnest(generate_series(DATE '2025-04-13', DATE '2025-04-15', INTERVAL 1 DAY))::DATE"
    ") WHERE business_date IS NOT NULL"
)

DAILY_ORDER_TOTALS_SQL = pipeline_ctes() + (
    "SELECT business_date, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,"
    " CAST(round(sum(CAST(amount AS DECIMAL(28,4))), 2) AS DOUBLE) AS total_amount"
    " FROM latest GROUP BY business_date"
)

MART_AS_OF_SQL = (
    _with(
        TYPED_EVENTS_CTE,
        "known AS (SELECT * FROM typed WHERE ingested_at < TIMESTAMP '2025-04-20 00:00:00')",
        DEDUP_CTE.format(source="known"),
        LATEST_CTE,
    )
    + MART_SELECT.format(source="latest")
)


# Published detail with its instants as UTC wall times.
DETAIL_CTE = r"""
detail AS (SELECT * REPLACE (ingested_at AT TIME ZONE 'UTC' AS ingested_at) FROM published_order_detail)"""

ROW_COUNT_SQL = "SELECT count(*) AS rows FROM published_order_detail"

ROWS_PER_DATE_SQL = "SELECT business_date, count(*) AS rows FROM published_order_detail GROUP BY business_date"

DAILY_AMOUNT_STATS_SQL = (
    "SELECT business_date, count(*) AS qtd_registros,"
    " CAST(sum(CAST(amount AS DECIMAL(38,10))) AS DOUBLE) AS valor_total,"
    " CAST(sum(CAST(amount AS DECIMAL(38,10))) AS DOUBLE) / count(amount) AS valor_medio"
    " FROM published_order_detail GROUP BY business_date"
)

STATUS_DISTRIBUTION_SQL = "SELECT status, count(*) AS count FROM published_order_detail GROUP BY status"

DATE_STATUS_COUNTS_SQL = (
    "SELECT business_date, status, count(*) AS count FROM published_order_detail GROUP BY business_date, status"
)

REPEATED_KEYS_SQL = (
    "SELECT order_id, count(*) AS count FROM published_order_detail GROUP BY order_id HAVING count(*) > 1"
)

KEY_CARDINALITY_SQL = (
    "SELECT (SELECT count(*) FROM (SELECT DISTINCT order_id FROM published_order_detail)) AS distinct_order_ids,"
    " (SELECT count(*) FROM published_order_detail) AS total_rows"
)

NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM published_order_detail"
    for c in ("event_id", "order_id", "customer_id", "status", "amount", "business_date", "ingested_at", "source_file")
)

DATE_COVERAGE_SQL = "SELECT min(business_date) AS min_date, max(business_date) AS max_date FROM published_order_detail"

DAILY_FINANCIALS_SQL = (
    "SELECT business_date, CAST(sum(CAST(amount AS DECIMAL(38,10))) AS DOUBLE) AS total_amount,"
    " CAST(sum(CAST(amount AS DECIMAL(38,10))) AS DOUBLE) / count(amount) AS avg_amount"
    " FROM published_order_detail GROUP BY business_date"
)

TOP_ORDERS_SQL = _with(DETAIL_CTE) + (
    "SELECT * FROM detail ORDER BY amount DESC NULLS LAST, order_id ASC NULLS FIRST,"
    " business_date ASC NULLS FIRST LIMIT 10"
)

ROWS_WITH_NULL_SQL = _with(DETAIL_CTE) + "SELECT * FROM detail WHERE amount IS NULL"

MISSING_DATES_SQL = (
    "WITH b AS (SELECT min(business_date) lo, max(business_date) hi FROM published_order_detail),"
    " days AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS business_date FROM b WHERE lo < hi)"
    " SELECT business_date FROM days WHERE business_date NOT IN"
    " (SELECT business_date FROM published_order_detail WHERE business_date IS NOT NULL)"
)

DETAIL_KEY_VIOLATIONS_SQL = (
    "SELECT 'null_business_date' AS rule, count(*) FILTER (WHERE business_date IS NULL) AS violations"
    " FROM published_order_detail"
    " UNION ALL SELECT 'null_status', count(*) FILTER (WHERE status IS NULL) FROM published_order_detail"
    " UNION ALL SELECT 'duplicate_order_day', count(*) FROM (SELECT order_id, business_date"
    " FROM published_order_detail GROUP BY ALL HAVING count(*) > 1)"
    " UNION ALL SELECT 'duplicate_event_id', count(*) FROM (SELECT event_id FROM published_order_detail"
    " WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1)"
)

MART_FROM_DETAIL_SQL = MART_SELECT.format(source="published_order_detail")

RAW_NULL_PROFILE_SQL = _with(TYPED_EVENTS_CTE) + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, {bad} AS unparsable FROM raw_typed"
    for c, bad in (
        ("event_id", "0"),
        ("order_id", "0"),
        ("customer_id", "0"),
        ("status", "0"),
        ("amount", "count(*) FILTER (WHERE isnan(amount))"),
        ("business_date", "count(*) FILTER (WHERE business_date IS NOT NULL AND typed_business_date IS NULL)"),
        ("ingested_at", "count(*) FILTER (WHERE ingested_at IS NOT NULL AND typed_ingested_at IS NULL)"),
        ("source_file", "0"),
    )
)

DUPLICATE_DELIVERIES_SQL = _with(TYPED_EVENTS_CTE) + (
    "SELECT g.event_id, g.copies, v.versions, g.first_ingested_at, g.last_ingested_at FROM"
    " (SELECT event_id, count(*) AS copies, min(typed_ingested_at) AS first_ingested_at,"
    "  max(typed_ingested_at) AS last_ingested_at FROM raw_typed WHERE event_id IS NOT NULL"
    "  GROUP BY event_id HAVING count(*) > 1) g"
    " JOIN (SELECT event_id, count(*) AS versions FROM (SELECT DISTINCT event_id, order_id, customer_id,"
    "  status, amount, business_date FROM raw_typed WHERE event_id IS NOT NULL) GROUP BY event_id) v"
    " USING (event_id)"
)

REPEATED_ROWS_SQL = (
    "SELECT event_id, order_id, customer_id, status, amount, business_date, ingested_at, source_file,"
    " count(*) AS occurrences FROM order_events GROUP BY ALL HAVING count(*) > 1"
)

CONFLICTING_RESENDS_SQL = _with(TYPED_EVENTS_CTE) + (
    "SELECT event_id, ingested_at, count(*) AS versions FROM ("
    " SELECT DISTINCT t.event_id, t.ingested_at, order_id, customer_id, status, amount, business_date, source_file"
    " FROM typed t JOIN (SELECT event_id, max(ingested_at) AS m FROM typed"
    "  WHERE event_id IS NOT NULL AND ingested_at IS NOT NULL GROUP BY event_id) x"
    " ON t.event_id = x.event_id AND t.ingested_at = x.m)"
    " GROUP BY event_id, ingested_at HAVING count(*) > 1"
)

MOVED_EVENTS_SQL = pipeline_ctes() + (
    "SELECT m.event_id, m.dates, m.first_date, m.last_date, d.business_date AS winner_date FROM"
    " (SELECT event_id, count(DISTINCT business_date) AS dates, min(business_date) AS first_date,"
    "  max(business_date) AS last_date FROM typed WHERE event_id IS NOT NULL GROUP BY event_id"
    "  HAVING count(DISTINCT business_date) > 1) m JOIN dedup d USING (event_id)"
)

ARRIVAL_LAG_PROFILE_SQL = _with(TYPED_EVENTS_CTE) + (
    "SELECT CAST(datediff('day', business_date, CAST(ingested_at AS DATE)) AS INTEGER) AS lag_days,"
    " count(*) AS deliveries FROM typed WHERE business_date IS NOT NULL AND ingested_at IS NOT NULL GROUP BY 1"
)

LOOKBACK_COVERAGE_SQL = pipeline_ctes() + (
    ", lags AS (SELECT datediff('day', business_date, CAST(ingested_at AS DATE)) AS lag FROM dedup"
    "  WHERE business_date IS NOT NULL AND ingested_at IS NOT NULL)"
    " SELECT CAST(n AS INTEGER) AS lookback_days, count(lag) FILTER (WHERE lag <= n) AS covered,"
    " count(lag) AS total, (count(lag) FILTER (WHERE lag <= n))::DOUBLE / NULLIF(count(lag), 0) AS share"
    " FROM range(0, 15) r(n) LEFT JOIN lags ON true GROUP BY n"
)

BEYOND_LOOKBACK_EVENTS_SQL = pipeline_ctes() + (
    " SELECT business_date, count(*) AS events,"
    " count(*) FILTER (WHERE datediff('day', business_date, CAST(ingested_at AS DATE)) > 2) AS late_events"
    " FROM dedup WHERE business_date IS NOT NULL AND ingested_at IS NOT NULL GROUP BY business_date"
)

STATUS_VARIANTS_SQL = (
    "SELECT status, lower(regexp_replace(status, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')) AS normalized,"
    " count(*) AS rows FROM order_events GROUP BY status"
)

SOURCE_FILE_PROFILE_SQL = _with(TYPED_EVENTS_CTE) + (
    "SELECT source_file, count(*) AS rows, count(DISTINCT event_id) AS events,"
    " min(typed_ingested_at) AS first_ingested_at, max(typed_ingested_at) AS last_ingested_at,"
    " count(*) FILTER (WHERE typed_business_date IS NULL OR typed_ingested_at IS NULL) AS bad_rows"
    " FROM raw_typed GROUP BY source_file"
)

FULL_MART_CTE = "full_mart AS (" + MART_SELECT.format(source="latest") + ")"

MART_RECONCILIATION_SQL = pipeline_ctes() + ", " + FULL_MART_CTE + (
    " SELECT coalesce(s.business_date, r.business_date) AS business_date, coalesce(s.status, r.status) AS status,"
    " s.orders_count AS stored_orders, s.customers_count AS stored_customers, s.total_amount AS stored_total,"
    " r.orders_count AS new_orders, r.customers_count AS new_customers, r.total_amount AS new_total,"
    " CASE WHEN r.business_date IS NULL THEN 'only_stored' WHEN s.business_date IS NULL THEN 'only_recomputed'"
    "  WHEN s.orders_count IS NOT DISTINCT FROM r.orders_count AND s.customers_count IS NOT DISTINCT FROM"
    "  r.customers_count AND s.total_amount IS NOT DISTINCT FROM r.total_amount THEN 'same' ELSE 'changed' END"
    " AS outcome FROM published_daily_mart s FULL OUTER JOIN"
    " (SELECT * FROM full_mart WHERE business_date IS NOT NULL AND status IS NOT NULL) r"
    " ON s.business_date = r.business_date AND s.status = r.status"
)

DETAIL_RECONCILIATION_SQL = pipeline_ctes() + ", " + DETAIL_CTE.strip() + (
    " SELECT coalesce(p.order_id, r.order_id) AS order_id, coalesce(p.business_date, r.business_date) AS business_date,"
    " p.event_id AS published_event_id, r.event_id AS recomputed_event_id,"
    " CASE WHEN r.order_id IS NULL THEN 'only_published' WHEN p.business_date IS NULL THEN 'only_recomputed'"
    "  ELSE 'changed' END AS outcome"
    " FROM detail p FULL OUTER JOIN"
    " (SELECT * FROM latest WHERE order_id IS NOT NULL AND business_date IS NOT NULL) r"
    " ON p.order_id = r.order_id AND p.business_date = r.business_date"
    " WHERE NOT (p.business_date IS NOT NULL AND r.order_id IS NOT NULL"
    "  AND p.event_id IS NOT DISTINCT FROM r.event_id AND p.customer_id IS NOT DISTINCT FROM r.customer_id"
    "  AND p.status IS NOT DISTINCT FROM r.status AND p.amount IS NOT DISTINCT FROM r.amount"
    "  AND p.ingested_at IS NOT DISTINCT FROM r.ingested_at AND p.source_file IS NOT DISTINCT FROM r.source_file)"
)

WINDOW_VS_FULL_DIFF_SQL = (
    _with(
        TYPED_EVENTS_CTE,
        "scan AS (SELECT * FROM typed WHERE " + WINDOW_FILTER.format(**SAMPLE_WINDOW) + ")",
        DEDUP_CTE.format(source="scan").replace("dedup AS", "wdedup AS"),
        LATEST_CTE.replace("latest AS", "wlatest AS").replace("FROM dedup", "FROM wdedup"),
        "window_mart AS (" + MART_SELECT.format(source="wlatest") + ")",
        DEDUP_CTE.format(source="typed"),
        LATEST_CTE,
        FULL_MART_CTE,
    )
    + " SELECT w.business_date, w.status, w.orders_count AS window_orders, w.customers_count AS window_customers,"
    " w.total_amount AS window_total, f.orders_count AS full_orders, f.customers_count AS full_customers,"
    " f.total_amount AS full_total FROM window_mart w LEFT JOIN full_mart f"
    " ON w.business_date = f.business_date AND w.status = f.status"
    " WHERE w.business_date IS NOT NULL AND w.status IS NOT NULL AND (f.business_date IS NULL"
    "  OR w.orders_count IS DISTINCT FROM f.orders_count OR w.customers_count IS DISTINCT FROM f.customers_count"
    "  OR w.total_amount IS DISTINCT FROM f.total_amount)"
)

CONSTRAINT_VIOLATIONS_SQL = pipeline_ctes() + ", " + FULL_MART_CTE + " " + " UNION ALL ".join(
    [
        f"SELECT 'null_{c}' AS rule, count(*) FILTER (WHERE {c} IS NULL) AS violations FROM full_mart"
        for c in ("business_date", "status", "orders_count", "customers_count", "total_amount")
    ]
    + [
        "SELECT 'duplicate_key', count(*) FROM (SELECT business_date, status FROM full_mart"
        " GROUP BY ALL HAVING count(*) > 1)"
    ]
)

# -- publishing ----------------------------------------------------------

VALID_CTE = r"""
checked AS (
  SELECT *, CASE
    WHEN event_id IS NULL THEN 'null_event_id'
    WHEN order_id IS NULL THEN 'null_order_id'
    WHEN typed_business_date IS NULL THEN 'bad_business_date'
    WHEN typed_ingested_at IS NULL THEN 'bad_ingested_at'
    WHEN status IS NULL THEN 'null_status'
    WHEN typed_amount IS NULL THEN 'bad_amount' END AS reason
  FROM raw_typed
),
valid AS (
  SELECT event_id, order_id, customer_id, status, typed_amount AS amount,
    typed_business_date AS business_date, typed_ingested_at AS ingested_at, source_file
  FROM checked WHERE reason IS NULL
)"""

RELOAD_RAW_SQL = "SELECT * FROM order_events"

QUARANTINE_BAD_EVENTS_SQL = _with(TYPED_EVENTS_CTE, VALID_CTE) + (
    "SELECT event_id, order_id, customer_id, status, amount, business_date, ingested_at, source_file, reason"
    " FROM checked WHERE reason IS NOT NULL"
)

PARTITIONED_ROUNDTRIP_SQL = LATEST_ORDER_STATE_SQL

OVERWRITE_DETAIL_SQL = LATEST_ORDER_STATE_SQL

PUBLISH_DETAIL_SQL = pipeline_ctes() + ", " + DETAIL_CTE.strip() + (
    " SELECT * FROM latest UNION ALL SELECT * FROM detail WHERE business_date NOT IN"
    " (SELECT business_date FROM latest WHERE business_date IS NOT NULL)"
)

REPLACE_WINDOW_SQL = (
    _with(
        TYPED_EVENTS_CTE,
        "scan AS (SELECT * FROM typed WHERE " + WINDOW_FILTER.format(**SAMPLE_WINDOW) + ")",
        DEDUP_CTE.format(source="scan"),
        LATEST_CTE,
        "new_rows AS (" + MART_SELECT.format(source="latest") + ")",
        "result AS (SELECT * FROM published_daily_mart WHERE business_date NOT BETWEEN DATE '2025-04-13'"
        " AND DATE '2025-04-15' UNION ALL SELECT * FROM new_rows)",
        "verdict AS (SELECT (SELECT count(*) FROM result WHERE business_date IS NULL OR status IS NULL"
        " OR orders_count IS NULL OR customers_count IS NULL OR total_amount IS NULL) + (SELECT count(*) FROM"
        " (SELECT business_date, status FROM result GROUP BY ALL HAVING count(*) > 1)) > 0 AS rejected)",
    )
    + " SELECT * FROM result WHERE NOT (SELECT rejected FROM verdict)"
    " UNION ALL SELECT * FROM published_daily_mart WHERE (SELECT rejected FROM verdict)"
)

UPSERT_LATEST_STATE_SQL = (
    _with(
        TYPED_EVENTS_CTE,
        DETAIL_CTE,
        "arrived AS (SELECT * FROM typed WHERE ingested_at >= TIMESTAMP '2025-05-15 00:00:00')",
        DEDUP_CTE.format(source="arrived"),
        LATEST_CTE,
        "new_rows AS (SELECT * FROM latest WHERE order_id IS NOT NULL AND business_date IS NOT NULL"
        " AND status IS NOT NULL)",
        "matched AS (SELECT d.* FROM detail d WHERE EXISTS (SELECT 1 FROM new_rows n"
        " WHERE n.order_id = d.order_id AND n.business_date = d.business_date))",
        "both_sides AS (SELECT *, 0 AS is_new FROM matched UNION ALL SELECT *, 1 AS is_new FROM new_rows)",
    )
    + " SELECT * EXCLUDE (rn, is_new) FROM (SELECT *, row_number() OVER (PARTITION BY order_id, business_date"
    " ORDER BY ingested_at DESC NULLS LAST, event_id DESC NULLS LAST, is_new DESC) AS rn FROM both_sides)"
    " WHERE rn = 1"
    " UNION ALL SELECT d.* FROM detail d WHERE NOT EXISTS (SELECT 1 FROM new_rows n"
    " WHERE n.order_id = d.order_id AND n.business_date = d.business_date)"
)

MERGE_MART_SQL = (
    _with(
        TYPED_EVENTS_CTE,
        VALID_CTE,
        "scan AS (SELECT * FROM valid WHERE " + WINDOW_FILTER.format(**SAMPLE_WINDOW) + ")",
        DEDUP_CTE.format(source="scan"),
        LATEST_CTE,
        "new_rows AS (" + MART_SELECT.format(source="latest") + ")",
    )
    + " SELECT * FROM published_daily_mart s WHERE NOT EXISTS (SELECT 1 FROM new_rows n"
    " WHERE n.business_date = s.business_date AND n.status = s.status) UNION ALL SELECT * FROM new_rows"
)


def _window_days(start: str, end: str) -> str:
    return f"SELECT unnest(generate_series(DATE '{start}', DATE '{end}', INTERVAL 1 DAY))::DATE AS business_date"


def _run_ctes(source: str, start: str, end: str) -> list[str]:
    """CTEs shared by the daily-run statements over rows of `source` (typed or valid)."""
    window = WINDOW_FILTER.format(start=start, end=end)
    return [
        f"scan AS (SELECT * FROM {source} WHERE {window})",
        "affected AS (SELECT DISTINCT business_date FROM ("
        f" SELECT t.business_date FROM {source} t WHERE EXISTS"
        " (SELECT 1 FROM scan s WHERE s.event_id IS NOT DISTINCT FROM t.event_id)"
        f" UNION ALL {_window_days(start, end)}) WHERE business_date IS NOT NULL)",
        DEDUP_CTE.format(source=source),
        LATEST_CTE,
        "full_mart AS (" + MART_SELECT.format(source="latest") + ")",
        "recomputed AS (SELECT * FROM full_mart WHERE business_date IN (SELECT business_date FROM affected))",
        "new_mart AS (SELECT * FROM published_daily_mart WHERE business_date NOT IN"
        " (SELECT business_date FROM affected) UNION ALL SELECT * FROM recomputed)",
        "new_detail AS (SELECT * FROM detail WHERE business_date NOT IN (SELECT business_date FROM affected)"
        " UNION ALL SELECT * FROM latest WHERE business_date IN (SELECT business_date FROM affected))",
    ]


def _strict_run_sql(output: str, start: str, end: str) -> str:
    published = "published_daily_mart" if output == "new_mart" else "detail"
    verdict = (
        "verdict AS (SELECT (SELECT count(*) FROM scan) > 0 AND ("
        "(SELECT count(*) FROM recomputed WHERE business_date IS NULL OR status IS NULL OR orders_count IS NULL"
        " OR customers_count IS NULL OR total_amount IS NULL)"
        " + (SELECT count(*) FROM (SELECT business_date, status FROM recomputed GROUP BY ALL HAVING count(*) > 1))"
        " + (SELECT count(*) FROM dedup d WHERE d.business_date IS NULL AND EXISTS"
        " (SELECT 1 FROM scan s WHERE s.event_id IS NOT DISTINCT FROM d.event_id))) = 0 AS publish)"
    )
    return _with(TYPED_EVENTS_CTE, DETAIL_CTE, *_run_ctes("typed", start, end), verdict) + (
        f" SELECT * FROM {output} WHERE (SELECT publish FROM verdict)"
        f" UNION ALL SELECT * FROM {published} WHERE NOT (SELECT publish FROM verdict)"
    )


def _validated_run_sql(start: str, end: str) -> str:
    return _with(TYPED_EVENTS_CTE, VALID_CTE, DETAIL_CTE, *_run_ctes("valid", start, end)) + (
        " SELECT * FROM new_mart WHERE (SELECT count(*) FROM scan) > 0"
        " UNION ALL SELECT * FROM published_daily_mart WHERE (SELECT count(*) FROM scan) = 0"
    )


WINDOW_RUN_SQL = _strict_run_sql("new_mart", "2025-04-13", "2025-04-15")

WINDOW_RUN_DETAIL_SQL = _strict_run_sql("new_detail", "2025-04-13", "2025-04-15")

VALIDATED_WINDOW_RUN_SQL = _validated_run_sql("2025-04-13", "2025-04-15")

WINDOW_RERUN_SQL = VALIDATED_WINDOW_RUN_SQL

WINDOW_RUN_RESTART_SQL = VALIDATED_WINDOW_RUN_SQL

EMPTY_WINDOW_RUN_SQL = _validated_run_sql("2025-12-29", "2025-12-31")

BACKFILL_SQL = _validated_run_sql("2025-03-30", "2025-04-10")

DAY_BY_DAY_BACKFILL_SQL = BACKFILL_SQL

RUN_PLAN_SQL = (
    "SELECT run_id, arg_max(run_date, attempt) AS run_date,"
    " CAST(coalesce(arg_max(lookback_days, attempt), 2) AS INTEGER) AS lookback_days,"
    " arg_max(run_date, attempt) - CAST(coalesce(arg_max(lookback_days, attempt), 2) AS INTEGER) AS window_start,"
    " arg_max(run_date, attempt) AS window_end, count(DISTINCT attempt) AS attempts,"
    " max(queued_at) AT TIME ZONE 'UTC' AS last_queued_at FROM scheduled_runs GROUP BY run_id"
)

_RUN_WINDOWS_CTE = r"""
windows AS (
  SELECT DISTINCT run_date, CAST(coalesce(lookback_days, 2) AS INTEGER) AS lookback_days,
    run_date - CAST(coalesce(lookback_days, 2) AS INTEGER) AS window_start, run_date AS window_end
  FROM scheduled_runs WHERE run_date IS NOT NULL
)"""


def _per_window_sql(source: str) -> list[str]:
    return [
        _RUN_WINDOWS_CTE,
        "wscan AS (SELECT w.run_date, w.lookback_days, w.window_start, w.window_end, t.* FROM windows w"
        f" JOIN {source} t ON (t.business_date BETWEEN w.window_start AND w.window_end)"
        " OR (t.ingested_at >= w.window_start AND t.ingested_at < w.window_end + INTERVAL 1 DAY))",
        "waffected AS (SELECT DISTINCT run_date, lookback_days, business_date FROM ("
        f" SELECT i.run_date, i.lookback_days, t.business_date FROM {source} t JOIN"
        " (SELECT DISTINCT run_date, lookback_days, event_id FROM wscan) i"
        " ON t.event_id IS NOT DISTINCT FROM i.event_id"
        " UNION ALL SELECT run_date, lookback_days,"
        " unnest(generate_series(window_start, window_end, INTERVAL 1 DAY))::DATE FROM windows)"
        " WHERE business_date IS NOT NULL)",
    ]


_PER_WINDOW_DETAIL = [
    "wkept AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY run_date, lookback_days,"
    " event_id ORDER BY ingested_at DESC NULLS LAST, order_id DESC NULLS LAST, customer_id DESC NULLS LAST,"
    " status COLLATE \"binary\" DESC NULLS LAST, amount DESC NULLS LAST, business_date DESC NULLS LAST,"
    " source_file COLLATE \"binary\" DESC NULLS LAST) AS rn FROM wscan) WHERE rn = 1)",
    "wdetail AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY run_date, lookback_days,"
    " order_id, business_date ORDER BY ingested_at DESC NULLS LAST, event_id DESC NULLS LAST) AS rn FROM wkept)"
    " WHERE rn = 1)",
]

RUN_METRICS_SQL = (
    _with(
        TYPED_EVENTS_CTE,
        *_per_window_sql("typed"),
        *_PER_WINDOW_DETAIL,
    )
    + " SELECT w.run_date, w.lookback_days,"
    " (SELECT count(*) FROM wscan s WHERE s.run_date = w.run_date AND s.lookback_days = w.lookback_days) AS rows_read,"
    " (SELECT count(*) FROM wkept s WHERE s.run_date = w.run_date AND s.lookback_days = w.lookback_days) AS events_kept,"
    " (SELECT count(*) FROM wdetail s WHERE s.run_date = w.run_date AND s.lookback_days = w.lookback_days) AS detail_rows,"
    " (SELECT count(*) FROM (SELECT DISTINCT business_date, status FROM wdetail s WHERE s.run_date = w.run_date"
    "  AND s.lookback_days = w.lookback_days)) AS mart_rows,"
    " (SELECT count(*) FROM waffected s WHERE s.run_date = w.run_date AND s.lookback_days = w.lookback_days)"
    " AS affected_dates FROM windows w"
)

SCHEDULED_CATCHUP_SQL = (
    _with(
        TYPED_EVENTS_CTE,
        VALID_CTE,
        DETAIL_CTE,
        *_per_window_sql("valid"),
        "affected AS (SELECT DISTINCT business_date FROM waffected a WHERE EXISTS (SELECT 1 FROM wscan s"
        " WHERE s.run_date = a.run_date AND s.lookback_days = a.lookback_days))",
        DEDUP_CTE.format(source="valid"),
        LATEST_CTE,
        "full_mart AS (" + MART_SELECT.format(source="latest") + ")",
    )
    + " SELECT * FROM published_daily_mart WHERE business_date NOT IN (SELECT business_date FROM affected)"
    " UNION ALL SELECT * FROM full_mart WHERE business_date IN (SELECT business_date FROM affected)"
)

# -- streaming -------------------------------------------------------------

STREAMING_EVENT_DEDUP_SQL = DEDUP_EVENTS_SQL

STREAMING_LATEST_STATE_SQL = LATEST_ORDER_STATE_SQL

STREAMING_DAILY_MART_SQL = FULL_HISTORY_MART_SQL

STREAMING_WINDOW_PUBLISH_SQL = (
    _with(TYPED_EVENTS_CTE, VALID_CTE, DEDUP_CTE.format(source="valid"), LATEST_CTE)
    + " SELECT * FROM published_daily_mart WHERE business_date NOT IN (SELECT business_date FROM valid)"
    " UNION ALL " + MART_SELECT.format(source="latest")
)


NORMALIZED_STATUS_MART_SQL = pipeline_ctes() + ", " + (
    "norm AS (SELECT * REPLACE (lower(regexp_replace(status, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')) AS status)"
    " FROM latest) " + MART_SELECT.format(source="norm")
)

STATUS_SYNONYMS_MART_SQL = pipeline_ctes() + ", " + (
    "norm AS (SELECT * REPLACE (lower(regexp_replace(status, '^[\\s\\p{Z}\\x{85}]+|[\\s\\p{Z}\\x{85}]+$', '', 'g')) AS status)"
    " FROM latest), folded AS (SELECT n.* REPLACE (coalesce(s.status, n.status) AS status) FROM norm n LEFT JOIN"
    " (SELECT spelling, min(status) AS status FROM status_synonyms GROUP BY spelling) s ON n.status = s.spelling) "
    + MART_SELECT.format(source="folded")
)

ORDER_STATE_HISTORY_SQL = _with(TYPED_EVENTS_CTE, VALID_CTE, DEDUP_CTE.format(source="valid")) + (
    ", runs AS (SELECT * FROM (SELECT *, lag(event_id) OVER w AS last_id, lag(status) OVER w AS last_status,"
    " lag(amount) OVER w AS last_amount FROM dedup WINDOW w AS (PARTITION BY order_id ORDER BY ingested_at, event_id))"
    " WHERE last_id IS NULL OR status <> last_status OR amount <> last_amount)"
    " SELECT order_id, event_id, status, amount, ingested_at AS valid_from,"
    " lead(ingested_at) OVER (PARTITION BY order_id ORDER BY ingested_at, event_id) AS valid_to FROM runs"
)

# The mart known on every arrival day, rebuilt from scratch, and compared with the one known a day earlier.
MART_RESTATEMENTS_SQL = _with(
    TYPED_EVENTS_CTE,
    "days AS (SELECT day, row_number() OVER (ORDER BY day) AS n FROM"
    " (SELECT DISTINCT CAST(ingested_at AS DATE) AS day FROM typed WHERE ingested_at IS NOT NULL))",
    "known AS (SELECT d.n, t.* FROM days d JOIN typed t ON t.ingested_at < d.day + INTERVAL 1 DAY)",
    DEDUP_CTE.format(source="known").replace("PARTITION BY event_id", "PARTITION BY n, event_id"),
    LATEST_CTE.replace("PARTITION BY order_id", "PARTITION BY n, order_id"),
    "marts AS (" + MART_SELECT.format(source="latest").replace("SELECT business_date", "SELECT n, business_date").replace("GROUP BY", "GROUP BY n,") + ")",
) + (
    "SELECT business_date, status, day AS known_on, change, orders_count, customers_count, total_amount FROM ("
    " SELECT a.*, CASE WHEN b.n IS NULL THEN 'new' WHEN a.orders_count <> b.orders_count OR a.customers_count <> b.customers_count"
    "  OR a.total_amount IS DISTINCT FROM b.total_amount THEN 'changed' END AS change FROM marts a LEFT JOIN marts b ON a.n = b.n + 1"
    "  AND a.business_date IS NOT DISTINCT FROM b.business_date AND a.status IS NOT DISTINCT FROM b.status"
    " UNION ALL SELECT b.n + 1, b.business_date, b.status, NULL, NULL, NULL, 'removed' FROM marts b WHERE NOT EXISTS"
    "  (SELECT 1 FROM marts a WHERE a.n = b.n + 1 AND a.business_date IS NOT DISTINCT FROM b.business_date"
    "  AND a.status IS NOT DISTINCT FROM b.status)) JOIN days USING (n) WHERE change IS NOT NULL"
)

RUN_DRIFT_HISTORY_SQL = (
    _with(
        TYPED_EVENTS_CTE,
        *_per_window_sql("typed"),
        *_PER_WINDOW_DETAIL,
        "wmart AS (" + MART_SELECT.format(source="wdetail").replace("SELECT business_date", "SELECT run_date, lookback_days, business_date")
        .replace("GROUP BY", "GROUP BY run_date, lookback_days,") + ")",
        DEDUP_CTE.format(source="typed"),
        LATEST_CTE,
        FULL_MART_CTE,
        "stale AS (SELECT w.run_date, w.lookback_days, count(*) AS n FROM wmart w LEFT JOIN full_mart f"
        " ON w.business_date = f.business_date AND w.status = f.status"
        " WHERE w.business_date IS NOT NULL AND w.status IS NOT NULL AND (f.business_date IS NULL"
        " OR w.orders_count <> f.orders_count OR w.customers_count <> f.customers_count"
        " OR w.total_amount IS DISTINCT FROM f.total_amount) GROUP BY ALL)",
        "plan AS (" + RUN_PLAN_SQL + ")",
    )
    + "SELECT run_id, p.run_date, p.lookback_days, coalesce(n, 0) AS stale_rows FROM plan p LEFT JOIN stale s"
    " ON p.run_date = s.run_date AND p.lookback_days = s.lookback_days"
)

# The rows of the April resend files are taken out of the valid rows; every date their events carry is recomputed.
WITHDRAW_LANDING_FILES_SQL = _with(
    TYPED_EVENTS_CTE,
    VALID_CTE,
    "gone AS (SELECT * FROM valid WHERE starts_with(source_file, 'landing/retry/dt=2025-04'))",
    "remaining AS (SELECT * FROM valid WHERE NOT coalesce(starts_with(source_file, 'landing/retry/dt=2025-04'), false))",
    "affected AS (SELECT DISTINCT business_date FROM valid WHERE event_id IN (SELECT event_id FROM gone))",
    DEDUP_CTE.format(source="remaining"),
    LATEST_CTE,
    FULL_MART_CTE,
) + (
    "SELECT * FROM published_daily_mart WHERE business_date NOT IN (SELECT business_date FROM affected)"
    " UNION ALL SELECT * FROM full_mart WHERE business_date IN (SELECT business_date FROM affected)"
)

VALID_EVENTS = _with(TYPED_EVENTS_CTE, VALID_CTE, DEDUP_CTE.format(source="valid"))

FIRST_EVENTS_CTE = (
    ", placed AS (SELECT order_id, customer_id, amount, ingested_at AS placed_at, event_id FROM dedup"
    " QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at, event_id) = 1)"
)

PREVIOUS_ORDERS_SQL = VALID_EVENTS + FIRST_EVENTS_CTE + (
    ", linked AS (SELECT order_id, customer_id, placed_at,"
    " CASE WHEN customer_id IS NOT NULL THEN lag(order_id) OVER w END AS previous_order_id,"
    " CASE WHEN customer_id IS NOT NULL THEN lag(placed_at) OVER w END AS previous_placed_at"
    " FROM placed WINDOW w AS (PARTITION BY customer_id ORDER BY placed_at, event_id))"
    " SELECT l.*, e.status AS previous_status, e.amount AS previous_amount FROM linked l"
    " LEFT JOIN dedup e ON e.order_id = l.previous_order_id AND e.ingested_at <= l.placed_at"
    " QUALIFY row_number() OVER (PARTITION BY l.order_id ORDER BY e.ingested_at DESC, e.event_id DESC) = 1"
)

DOUBLE_SUBMISSIONS_SQL = VALID_EVENTS + FIRST_EVENTS_CTE + (
    ", gaps AS (SELECT *, coalesce(placed_at - lag(placed_at) OVER w > INTERVAL 60 MINUTE, true) AS opens FROM placed"
    " WHERE customer_id IS NOT NULL WINDOW w AS (PARTITION BY customer_id, amount ORDER BY placed_at, event_id)),"
    " numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY customer_id, amount ORDER BY placed_at, event_id) AS nth FROM gaps)"
    " SELECT order_id, customer_id, amount, placed_at AS submitted_at,"
    " first_value(order_id) OVER (PARTITION BY customer_id, amount, nth ORDER BY placed_at, event_id) AS first_order_id,"
    " count(*) OVER (PARTITION BY customer_id, amount, nth) AS group_orders FROM numbered QUALIFY group_orders > 1"
)

# Every choice of states of every course, each path once per order.
COMMON_STATUS_PATHS_SQL = VALID_EVENTS + (
    ", named AS (SELECT order_id, ingested_at, event_id,"
    " lower(regexp_replace(status, '^[\\s\\p{Z}\\x{85}]+|[\\s\\p{Z}\\x{85}]+$', '', 'g')) AS status FROM dedup),"
    " turns AS (SELECT * FROM named QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY order_id ORDER BY ingested_at, event_id)),"
    " courses AS (SELECT order_id, list(status ORDER BY ingested_at, event_id) AS course FROM turns GROUP BY order_id),"
    " paths AS (SELECT DISTINCT order_id, list_filter(course, lambda s, i: (choice >> (i - 1)::INT) & 1 = 1) AS path"
    " FROM courses, unnest(generate_series(1, (1 << len(course)) - 1)) AS c(choice))"
    " SELECT path, count(*) AS orders FROM paths GROUP BY path HAVING count(*) >= 0.01 * (SELECT count(*) FROM courses)"
)

SUSPECT_AMOUNTS_SQL = VALID_EVENTS + "," + LATEST_CTE + (
    ", usual AS (SELECT business_date, median(amount) AS usual_amount FROM latest GROUP BY business_date)"
    " SELECT order_id, business_date, event_id, status, amount, usual_amount FROM latest JOIN usual USING (business_date)"
    " WHERE amount > 100 * usual_amount"
)

ORDER_LEVEL_CHANGES_SQL = "WITH totals AS (" + DAILY_ORDER_TOTALS_SQL + ")" + (
    ", days AS (SELECT unnest(generate_series(min(business_date), max(business_date), INTERVAL 1 DAY))::DATE AS day FROM totals),"
    " filled AS (SELECT day, coalesce(orders, 0)::DOUBLE AS orders, coalesce(customers, 0)::DOUBLE AS customers,"
    " coalesce(total_amount, 0) AS total_amount FROM days LEFT JOIN totals ON day = business_date),"
    " long AS (UNPIVOT filled ON orders, customers, total_amount INTO NAME metric VALUE value),"
    " judged AS (SELECT a.metric, a.day, a.value, median(b.value) AS usual, count(b.value) AS weeks FROM long a"
    " LEFT JOIN long b ON b.metric = a.metric AND b.day IN (a.day - 7, a.day - 14, a.day - 21, a.day - 28) GROUP BY ALL),"
    " level AS (SELECT *, CASE WHEN weeks < 4 THEN 'none' WHEN value > 1.25 * usual THEN 'up' WHEN value < 0.75 * usual THEN 'down' ELSE 'none' END AS direction FROM judged)"
    " SELECT l.metric, l.day AS business_date, l.direction, l.value, l.usual FROM level l"
    " JOIN level n1 ON n1.metric = l.metric AND n1.day = l.day + 1 AND n1.direction = l.direction"
    " JOIN level n2 ON n2.metric = l.metric AND n2.day = l.day + 2 AND n2.direction = l.direction"
    " LEFT JOIN level b ON b.metric = l.metric AND b.day = l.day - 1"
    " WHERE l.direction <> 'none' AND b.direction IS DISTINCT FROM l.direction"
)

# The exact answers, and the range of amounts that is close enough: 2% of their number, or one place, to either side.
ROLLING_KPIS_SQL = VALID_EVENTS + "," + LATEST_CTE + (
    ", spans AS (SELECT unnest([1, 7, 28]) AS days), dates AS (SELECT DISTINCT business_date FROM latest),"
    " either AS (SELECT business_date, status, customer_id, amount FROM latest UNION ALL SELECT business_date, NULL, customer_id, amount FROM latest),"
    " ranges AS (SELECT d.business_date, s.days, e.status, count(DISTINCT customer_id) AS customers, list(amount ORDER BY amount) AS amounts"
    " FROM dates d, spans s, either e WHERE e.business_date BETWEEN d.business_date - (s.days - 1)::INT AND d.business_date GROUP BY ALL),"
    " slack AS (SELECT *, len(amounts) AS n, greatest(1, 0.02 * len(amounts)) AS off FROM ranges)"
    " SELECT business_date, days, status, customers,"
    " amounts[greatest(1, floor(0.5 * n - off))::INT] AS median_from, amounts[least(n, ceil(0.5 * n + off) + 1)::INT] AS median_to,"
    " amounts[greatest(1, floor(0.95 * n - off))::INT] AS p95_from, amounts[least(n, ceil(0.95 * n + off) + 1)::INT] AS p95_to FROM slack"
)

STUCK_ORDERS_SQL = VALID_EVENTS + (
    ", named AS (SELECT order_id, event_id, ingested_at, coalesce("
    "lower(regexp_replace(status, '^[\\s\\p{Z}\\x{85}]+|[\\s\\p{Z}\\x{85}]+$', '', 'g')) = 'pending', false) AS waits FROM dedup),"
    " turns AS (SELECT * FROM named QUALIFY waits IS DISTINCT FROM lag(waits) OVER (PARTITION BY order_id ORDER BY ingested_at, event_id)),"
    " runs AS (SELECT *, lead(ingested_at) OVER (PARTITION BY order_id ORDER BY ingested_at, event_id) AS resolved_at FROM turns)"
    " SELECT order_id, event_id, ingested_at AS pending_since, resolved_at FROM runs WHERE waits"
    " AND coalesce(resolved_at, (SELECT max(ingested_at) FROM valid)) - ingested_at > INTERVAL 7 DAY"
)
