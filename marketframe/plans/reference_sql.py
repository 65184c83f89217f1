"""Reference SQL (DuckDB dialect) stating what several queries return.

Each constant is a full statement over the raw tables registered as views
under their own names (``rate_snapshots``, ``macro_downloads``,
``rate_responses``, ``price_bars``), with the DuckDB session time zone set
to UTC.  Tests run them next to the Spark queries and compare the results.
They restate the definitions independently -- window functions where the
Spark plans use aggregates, calendars where Spark uses lags -- so the two
implementations check each other.
"""

# Day denoted by the provider's mixed date text (NULL when none).
_PARSED_DATE = r"""
CASE
  WHEN regexp_matches(trim(date), '^\d{4}-\d{2}-\d{2}T') THEN
    CASE WHEN try_strptime(substr(trim(date), 1, 10), '%Y-%m-%d') IS NOT NULL THEN
      CAST(timezone('UTC', TRY_CAST(
        CASE WHEN regexp_matches(substr(trim(date), 12), '(?i)(z|utc|gmt|[+-]\d{2}(:?\d{2})?)$')
             THEN trim(date) ELSE trim(date) || 'Z' END AS TIMESTAMPTZ)) AS DATE)
    END
  WHEN regexp_matches(trim(date), '^\d{4}-\d{2}-\d{2}') THEN
    CAST(try_strptime(substr(trim(date), 1, 10), '%Y-%m-%d') AS DATE)
END
"""

_NORMALIZED = f"""
normalized AS (
  SELECT base AS base_currency, exchange_date, e.key AS currency, e.value AS rate,
         TRY_CAST(ingested_at AS TIMESTAMPTZ) AS ingested_at, file_path
  FROM (
    SELECT file_path, base, ingested_at, {_PARSED_DATE} AS exchange_date,
           unnest(map_entries(results)) AS e
    FROM rate_snapshots
  )
  WHERE exchange_date IS NOT NULL
)"""

_LATEST = f"""
{_NORMALIZED},
latest AS (
  SELECT base_currency, exchange_date, currency, rate, ingested_at, deliveries
  FROM (
    SELECT *, count(*) OVER k AS deliveries,
           row_number() OVER (k ORDER BY ingested_at DESC NULLS LAST, rate DESC,
                                base_currency DESC) AS rn
    FROM normalized
    WINDOW k AS (PARTITION BY currency, exchange_date)
  )
  WHERE rn = 1
)"""

_CHANGES = f"""
{_LATEST},
changes AS (
  SELECT currency, exchange_date, rate,
         lag(exchange_date) OVER w AS prev_date,
         lag(rate) OVER w AS prev_rate
  FROM latest
  WINDOW w AS (PARTITION BY currency ORDER BY exchange_date)
),
changes2 AS (
  SELECT *, CASE WHEN prev_rate <> 0 THEN rate / prev_rate - 1 END AS pct_change,
         CASE WHEN rate > 0 AND prev_rate > 0 THEN ln(rate / prev_rate) END AS log_change
  FROM changes
)"""


def _clean(mark: str) -> str:
    return f"""
    SELECT base_currency, exchange_date, currency, rate, ingested_at FROM (
      SELECT *, row_number() OVER (PARTITION BY currency, exchange_date
                 ORDER BY ingested_at DESC NULLS LAST, rate DESC, base_currency DESC) AS rn
      FROM normalized WHERE contains(file_path, '{mark}')
    ) WHERE rn = 1"""


_SILVER = f"""
{_NORMALIZED},
hist AS ({_clean('/forex_historical_data/')}),
daily AS ({_clean('/forex_daily_data/')}),
silver AS (
  SELECT CASE WHEN t.currency IS NOT NULL THEN t.base_currency ELSE s.base_currency END AS base_currency,
         coalesce(t.exchange_date, s.exchange_date) AS exchange_date,
         coalesce(t.currency, s.currency) AS currency,
         CASE WHEN t.currency IS NOT NULL AND s.currency IS NOT NULL AND t.rate <> s.rate THEN s.rate
              WHEN t.currency IS NOT NULL THEN t.rate ELSE s.rate END AS rate,
         CASE WHEN t.currency IS NOT NULL THEN t.ingested_at ELSE s.ingested_at END AS ingested_at
  FROM hist t FULL JOIN daily s
    ON t.currency = s.currency AND t.exchange_date = s.exchange_date
)"""

_PRICES = """
long_prices AS (
  SELECT CAST("Date" AS DATE) AS market_date, asset, value, ingested_at
  FROM (
    SELECT "Date", ingested_at, 'GLD' AS asset, GLD AS value FROM macro_downloads
    UNION ALL SELECT "Date", ingested_at, 'USO', USO FROM macro_downloads
    UNION ALL SELECT "Date", ingested_at, '^STOXX50E', STOXX50E FROM macro_downloads
    UNION ALL SELECT "Date", ingested_at, '^TNX', TNX FROM macro_downloads
  )
),
clean_prices AS (
  SELECT market_date, asset, value, ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY market_date, asset
              ORDER BY ingested_at DESC NULLS LAST, value IS NOT NULL DESC, value DESC) AS rn
    FROM long_prices
  ) WHERE rn = 1
),
wide AS (
  SELECT market_date,
         max(value) FILTER (WHERE asset = 'GLD') AS gld,
         max(value) FILTER (WHERE asset = 'USO') AS uso,
         max(value) FILTER (WHERE asset = '^STOXX50E') AS stoxx50e,
         max(value) FILTER (WHERE asset = '^TNX') AS us_10y_yield
  FROM clean_prices
  WHERE asset IN ('GLD', 'USO', '^STOXX50E', '^TNX')
  GROUP BY market_date
)"""

PARSE_MIXED_DATE_SQL = f"""
SELECT date AS date_text, {_PARSED_DATE} AS exchange_date
FROM (SELECT DISTINCT date FROM rate_snapshots)
"""

EXPLODE_RATES_SQL = """
SELECT file_path, date, base, ingested_at, e.key AS currency, e.value AS rate
FROM (SELECT *, unnest(map_entries(results)) AS e FROM rate_snapshots)
"""

NORMALIZE_RATES_SQL = f"WITH {_NORMALIZED} SELECT * FROM normalized"

LATEST_RATE_PER_KEY_SQL = f"WITH {_LATEST} SELECT * FROM latest"

DAILY_RATE_CHANGES_SQL = f"""
WITH {_CHANGES}
SELECT currency, exchange_date, rate, prev_date, prev_rate, pct_change, log_change FROM changes2
"""

MONTHLY_RATE_SUMMARY_SQL = f"""
WITH {_LATEST}
SELECT currency, strftime(exchange_date, '%Y-%m') AS month, count(*) AS days,
       arg_min(rate, exchange_date) AS first_rate, arg_max(rate, exchange_date) AS last_rate,
       min(rate) AS min_rate, max(rate) AS max_rate, avg(rate) AS avg_rate
FROM latest GROUP BY 1, 2
"""

CURRENCY_COVERAGE_SQL = f"""
WITH {_LATEST}
SELECT currency, min(exchange_date) AS first_date, max(exchange_date) AS last_date,
       count(*) AS days_present,
       (max(exchange_date) - min(exchange_date)) + 1 - count(*) AS days_missing
FROM latest GROUP BY currency
"""

RATE_CALENDAR_GAPS_SQL = f"""
WITH {_LATEST},
span AS (SELECT currency, min(exchange_date) AS lo, max(exchange_date) AS hi FROM latest GROUP BY 1),
cal AS (SELECT currency, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM span),
missing AS (
  SELECT c.currency, c.d FROM cal c
  LEFT JOIN latest l ON l.currency = c.currency AND l.exchange_date = c.d
  WHERE l.currency IS NULL
),
grouped AS (
  SELECT currency, d, d - CAST(row_number() OVER (PARTITION BY currency ORDER BY d) AS INTEGER) AS g
  FROM missing
)
SELECT currency, min(d) AS gap_start, max(d) AS gap_end, CAST(count(*) AS INTEGER) AS gap_days
FROM grouped GROUP BY currency, g
"""

NEW_CURRENCY_FIRST_SEEN_SQL = f"""
WITH {_NORMALIZED}
SELECT currency, min(exchange_date) AS first_exchange_date, max(exchange_date) AS last_exchange_date,
       min(ingested_at) AS first_ingested_at, count(*) AS documents
FROM normalized GROUP BY currency
"""

RATE_REVISION_HISTORY_SQL = f"""
WITH {_NORMALIZED},
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY currency, exchange_date ORDER BY ingested_at ASC NULLS LAST, rate ASC) AS r_first,
    row_number() OVER (PARTITION BY currency, exchange_date ORDER BY ingested_at DESC NULLS LAST, rate DESC) AS r_last
  FROM normalized
)
SELECT currency, exchange_date, count(*) AS deliveries, count(DISTINCT rate) AS distinct_rates,
       max(rate) FILTER (WHERE r_first = 1) AS first_rate,
       max(rate) FILTER (WHERE r_last = 1) AS last_rate,
       max(rate) - min(rate) AS spread
FROM ranked GROUP BY currency, exchange_date
HAVING count(DISTINCT rate) >= 2
"""

TOP_MOVERS_SQL = f"""
WITH {_CHANGES}
SELECT exchange_date, CAST(rank AS INTEGER) AS rank, currency, pct_change FROM (
  SELECT *, row_number() OVER (PARTITION BY exchange_date
             ORDER BY abs(pct_change) DESC, currency COLLATE "C" ASC) AS rank
  FROM changes2 WHERE pct_change IS NOT NULL
) WHERE rank <= 5
"""

RATE_JUMP_FLAGS_SQL = f"""
WITH {_CHANGES}
SELECT currency, exchange_date, prev_rate, rate, pct_change,
       CASE WHEN rate = 0 THEN 'zero' ELSE 'jump' END AS reason
FROM changes2
WHERE rate = 0 OR abs(pct_change) > 0.10
"""

LEFT_JOIN_ON_DATE_SQL = f"""
WITH {_SILVER}, {_PRICES}
SELECT s.exchange_date, s.base_currency, s.currency, s.rate, s.ingested_at,
       w.gld, w.uso, w.stoxx50e, w.us_10y_yield
FROM silver s LEFT JOIN wide w ON w.market_date = s.exchange_date
"""

FORWARD_FILL_PRICES_SQL = f"""
WITH {_SILVER}, {_PRICES},
j AS (
  SELECT s.exchange_date, s.base_currency, s.currency, s.rate, s.ingested_at,
         w.gld, w.uso, w.stoxx50e, w.us_10y_yield
  FROM silver s LEFT JOIN wide w ON w.market_date = s.exchange_date
)
SELECT exchange_date, base_currency, currency, rate, ingested_at,
       last_value(gld IGNORE NULLS) OVER w AS gld,
       last_value(uso IGNORE NULLS) OVER w AS uso,
       last_value(stoxx50e IGNORE NULLS) OVER w AS stoxx50e,
       last_value(us_10y_yield IGNORE NULLS) OVER w AS us_10y_yield
FROM j
WINDOW w AS (PARTITION BY currency ORDER BY exchange_date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

NORMALIZE_PRICES_SQL = f"WITH {_PRICES} SELECT * FROM long_prices"

WIDEN_PRICES_SQL = f"WITH {_PRICES} SELECT * FROM wide"

CALENDAR_FILLED_PRICES_SQL = f"""
WITH {_PRICES},
cal AS (SELECT CAST(unnest(generate_series(min(market_date), max(market_date), INTERVAL 1 DAY)) AS DATE) AS day FROM wide)
SELECT c.day,
       last_value(w.gld IGNORE NULLS) OVER o AS gld,
       last_value(w.uso IGNORE NULLS) OVER o AS uso,
       last_value(w.stoxx50e IGNORE NULLS) OVER o AS stoxx50e,
       last_value(w.us_10y_yield IGNORE NULLS) OVER o AS us_10y_yield
FROM cal c LEFT JOIN wide w ON w.market_date = c.day
WINDOW o AS (ORDER BY c.day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

ASOF_PRICES_FOR_RATES_SQL = f"""
WITH {_SILVER}, {_PRICES}
SELECT s.exchange_date, s.currency, s.rate,
  (SELECT arg_max(gld, market_date) FROM wide w WHERE w.market_date <= s.exchange_date AND gld IS NOT NULL) AS gld,
  (SELECT arg_max(uso, market_date) FROM wide w WHERE w.market_date <= s.exchange_date AND uso IS NOT NULL) AS uso,
  (SELECT arg_max(stoxx50e, market_date) FROM wide w WHERE w.market_date <= s.exchange_date AND stoxx50e IS NOT NULL) AS stoxx50e,
  (SELECT arg_max(us_10y_yield, market_date) FROM wide w WHERE w.market_date <= s.exchange_date AND us_10y_yield IS NOT NULL) AS us_10y_yield,
  (SELECT max(market_date) FROM wide w WHERE w.market_date <= s.exchange_date AND gld IS NOT NULL) AS price_date_gld
FROM silver s
"""

ASSET_MONTHLY_RETURNS_SQL = f"""
WITH {_PRICES},
long AS (
  SELECT market_date, 'gld' AS asset, gld AS value FROM wide
  UNION ALL SELECT market_date, 'uso', uso FROM wide
  UNION ALL SELECT market_date, 'stoxx50e', stoxx50e FROM wide
  UNION ALL SELECT market_date, 'us_10y_yield', us_10y_yield FROM wide
),
m AS (
  SELECT asset, strftime(market_date, '%Y-%m') AS month, max(market_date) AS month_end_date,
         arg_max(value, market_date) AS month_end_value
  FROM long WHERE value IS NOT NULL GROUP BY 1, 2
)
SELECT a.asset, a.month, a.month_end_date, a.month_end_value, b.month_end_value AS prev_value,
       CASE WHEN b.month_end_value <> 0 THEN a.month_end_value / b.month_end_value - 1 END AS monthly_return
FROM m a LEFT JOIN m b
  ON a.asset = b.asset
 AND b.month = strftime(CAST(a.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
"""

LATEST_BAR_PER_DAY_SQL = """
SELECT ticker, market_date, "Open", "High", "Low", "Close", "Volume", ingested_at FROM (
  SELECT *, CAST("Date" AS DATE) AS market_date,
         row_number() OVER (PARTITION BY ticker, CAST("Date" AS DATE)
           ORDER BY ingested_at DESC NULLS LAST, "Close" IS NOT NULL DESC, "Close" DESC,
                    "Volume" DESC NULLS LAST, "Open" DESC NULLS LAST,
                    "High" DESC NULLS LAST, "Low" DESC NULLS LAST) AS rn
  FROM price_bars
) WHERE rn = 1
"""

TICKER_DAILY_RETURNS_SQL = f"""
WITH b AS ({LATEST_BAR_PER_DAY_SQL}),
l AS (
  SELECT ticker, market_date, "Close" AS close,
         lag(market_date) OVER w AS prev_date, lag("Close") OVER w AS prev_close
  FROM b WINDOW w AS (PARTITION BY ticker ORDER BY market_date)
)
SELECT *, CASE WHEN prev_close <> 0 THEN close / prev_close - 1 END AS daily_return FROM l
"""

BAR_SANITY_CHECK_SQL = """
SELECT * FROM (
  SELECT *, 'missing_close' AS reason FROM price_bars WHERE "Close" IS NULL
  UNION ALL SELECT *, 'high_below_low' FROM price_bars WHERE "High" < "Low"
  UNION ALL SELECT *, 'close_outside_range' FROM price_bars
    WHERE "High" >= "Low" AND "Close" IS NOT NULL AND ("Close" < "Low" OR "Close" > "High")
  UNION ALL SELECT *, 'open_outside_range' FROM price_bars
    WHERE "High" >= "Low" AND "Open" IS NOT NULL AND ("Open" < "Low" OR "Open" > "High")
  UNION ALL SELECT *, 'negative_volume' FROM price_bars WHERE "Volume" < 0
  UNION ALL SELECT *, 'ticker_spacing' FROM price_bars WHERE ticker <> trim(ticker)
)
"""

BACKFILL_CALENDAR_SQL = """
SELECT base AS base_currency, CAST(d AS DATE) AS request_date, strftime(d, '%Y-%m-%d') AS request_text
FROM (SELECT DISTINCT base FROM rate_snapshots),
     generate_series(DATE '2025-01-01' - 14, DATE '2025-01-01' - 1, INTERVAL 1 DAY) AS t(d)
"""

INGESTION_LAG_REPORT_SQL = f"""
WITH lags AS (
  SELECT {_PARSED_DATE} AS exchange_date, TRY_CAST(ingested_at AS TIMESTAMPTZ) AS ts
  FROM rate_snapshots
),
l2 AS (
  SELECT strftime(exchange_date, '%Y-%m') AS month,
         CAST(CAST(timezone('UTC', ts) AS DATE) - exchange_date AS INTEGER) AS lag_days
  FROM lags WHERE exchange_date IS NOT NULL AND ts IS NOT NULL
)
SELECT month, count(*) AS documents, avg(lag_days) AS avg_lag_days,
       max(lag_days) AS max_lag_days, count(*) FILTER (WHERE lag_days > 1) AS late_documents
FROM l2 GROUP BY month
"""

ROLLING_RATE_VOLATILITY_SQL = f"""
WITH {_CHANGES}
SELECT currency, exchange_date, count(log_change) OVER w AS observations,
       CASE WHEN count(log_change) OVER w >= 2 THEN stddev_samp(log_change) OVER w END AS volatility
FROM changes2
WINDOW w AS (PARTITION BY currency ORDER BY exchange_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
"""

REBASE_RATES_SQL = f"""
WITH {_LATEST},
r AS (SELECT exchange_date, rate AS r FROM latest WHERE currency = 'USD' AND rate <> 0),
legs AS (
  SELECT exchange_date, currency, rate FROM latest
  UNION
  SELECT DISTINCT exchange_date, base_currency, 1.0 FROM latest
)
SELECT l.exchange_date, 'USD' AS base_currency, l.currency,
       CASE WHEN l.currency = 'USD' THEN 1.0 ELSE l.rate / r.r END AS rate
FROM legs l JOIN r USING (exchange_date)
"""

CROSS_RATES_SQL = f"""
WITH {_LATEST},
legs AS (
  SELECT exchange_date, currency, rate FROM latest
  UNION
  SELECT DISTINCT exchange_date, base_currency, 1.0 FROM latest
)
SELECT f.exchange_date, f.currency AS from_currency, t.currency AS to_currency,
       CASE WHEN f.rate <> 0 THEN t.rate / f.rate END AS cross_rate
FROM legs f JOIN legs t ON f.exchange_date = t.exchange_date AND f.currency <> t.currency
"""

BACKFILL_MISSING_DATES_SQL = f"""
WITH {_LATEST},
mark AS (SELECT max(exchange_date) + 1 AS as_of FROM latest),
win AS (
  SELECT CAST(unnest(generate_series(as_of - 14, as_of - 1, INTERVAL 1 DAY)) AS DATE) AS request_date
  FROM mark
)
SELECT request_date, strftime(request_date, '%Y-%m-%d') AS request_text
FROM win WHERE request_date NOT IN (SELECT exchange_date FROM latest)
"""

PRICE_SOURCE_RECONCILIATION_SQL = f"""
WITH {_PRICES},
bars AS (
  SELECT ticker, market_date, "Close" FROM (
    SELECT *, CAST("Date" AS DATE) AS market_date,
           row_number() OVER (PARTITION BY ticker, CAST("Date" AS DATE)
             ORDER BY ingested_at DESC NULLS LAST, "Close" IS NOT NULL DESC, "Close" DESC,
                      "Volume" DESC NULLS LAST) AS rn
    FROM price_bars WHERE ticker IN ('GLD', 'USO', '^STOXX50E', '^TNX')
  ) WHERE rn = 1
)
SELECT coalesce(p.market_date, b.market_date) AS market_date,
       coalesce(p.asset, b.ticker) AS asset,
       p.value AS macro_value, b."Close" AS bar_close,
       CASE WHEN p.value IS NOT NULL AND b."Close" IS NOT NULL AND p.value = b."Close" THEN 'match'
            WHEN p.value IS NOT NULL AND b."Close" IS NOT NULL THEN 'differs'
            WHEN p.value IS NOT NULL THEN 'macro_only'
            WHEN b."Close" IS NOT NULL THEN 'bars_only'
            ELSE 'both_null' END AS status
FROM clean_prices p FULL JOIN bars b ON p.market_date = b.market_date AND p.asset = b.ticker
"""

LANDING_FILE_INVENTORY_SQL = f"""
SELECT file_path,
       CASE WHEN contains(file_path, '/forex_historical_data/') THEN 'historical'
            WHEN contains(file_path, '/forex_daily_data/') THEN 'daily' ELSE 'other' END AS kind,
       count(*) AS documents,
       count(DISTINCT (date, base, CAST(results AS VARCHAR), ingested_at)) AS distinct_documents,
       count(*) FILTER (WHERE d IS NULL) AS bad_dates,
       min(d) AS first_date, max(d) AS last_date,
       min(TRY_CAST(ingested_at AS TIMESTAMPTZ)) AS first_ingested_at,
       max(TRY_CAST(ingested_at AS TIMESTAMPTZ)) AS last_ingested_at
FROM (SELECT *, {_PARSED_DATE} AS d FROM rate_snapshots)
GROUP BY file_path
"""

CARRIED_PRICE_AGE_SQL = f"""
WITH {_SILVER}, {_PRICES},
j AS (
  SELECT s.currency, s.exchange_date, w.gld, w.uso, w.stoxx50e, w.us_10y_yield
  FROM silver s LEFT JOIN wide w ON w.market_date = s.exchange_date
)
SELECT currency, exchange_date,
  CAST(exchange_date - max(CASE WHEN gld IS NOT NULL THEN exchange_date END) OVER w AS INTEGER) AS gld_age_days,
  CAST(exchange_date - max(CASE WHEN uso IS NOT NULL THEN exchange_date END) OVER w AS INTEGER) AS uso_age_days,
  CAST(exchange_date - max(CASE WHEN stoxx50e IS NOT NULL THEN exchange_date END) OVER w AS INTEGER) AS stoxx50e_age_days,
  CAST(exchange_date - max(CASE WHEN us_10y_yield IS NOT NULL THEN exchange_date END) OVER w AS INTEGER) AS us_10y_yield_age_days
FROM j
WINDOW w AS (PARTITION BY currency ORDER BY exchange_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

RATE_REJECTS_BY_FILE_SQL = f"""
SELECT file_path, 'bad_date' AS reason, count(*) AS rejects,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM rate_snapshots
WHERE ({_PARSED_DATE}) IS NULL
GROUP BY file_path
"""

GOLD_PRICE_GAPS_SQL = f"""
WITH {_PRICES},
span AS (SELECT min(market_date) AS first, max(market_date) AS last FROM clean_prices),
days AS (
  SELECT a.asset, CAST(d.day AS DATE) AS day
  FROM span, unnest(generate_series(first, last, INTERVAL 1 DAY)) AS d(day),
       (VALUES ('GLD'), ('USO'), ('^STOXX50E'), ('^TNX')) AS a(asset)
),
marked AS (
  SELECT d.asset, d.day, p.market_date IS NULL AS no_row, p.value IS NOT NULL AS has_close,
         sum(CASE WHEN p.value IS NOT NULL THEN 1 ELSE 0 END) OVER (PARTITION BY d.asset ORDER BY d.day) AS closes
  FROM days d LEFT JOIN clean_prices p ON p.asset = d.asset AND p.market_date = d.day
),
gaps AS (
  SELECT asset, min(day) AS gap_start, max(day) AS gap_end, CAST(count(*) AS INTEGER) AS gap_days,
         CAST(count(*) FILTER (WHERE NOT no_row) AS INTEGER) AS null_days,
         CAST(count(*) FILTER (WHERE no_row AND isodow(day) <= 5) AS INTEGER) AS missing_weekdays
  FROM marked WHERE NOT has_close GROUP BY asset, closes
)
SELECT *, CASE WHEN missing_weekdays > 0 THEN 'missing_download'
               WHEN null_days > 0 THEN 'holiday' ELSE 'weekend' END AS cause
FROM gaps
"""

RATE_VERSION_HISTORY_SQL = f"""
WITH {_NORMALIZED},
current AS (
  SELECT currency, exchange_date, ingested_at, max(rate) AS rate
  FROM normalized WHERE ingested_at IS NOT NULL GROUP BY ALL
),
begun AS (
  SELECT * FROM current
  WINDOW k AS (PARTITION BY currency, exchange_date ORDER BY ingested_at)
  QUALIFY row_number() OVER k = 1 OR rate IS DISTINCT FROM lag(rate) OVER k
)
SELECT currency, exchange_date, CAST(row_number() OVER k AS INTEGER) AS version, rate,
       ingested_at AS valid_from, lead(ingested_at) OVER k AS valid_to
FROM begun WINDOW k AS (PARTITION BY currency, exchange_date ORDER BY ingested_at)
"""

INGEST_RAW_SQL = """
SELECT table_name, CAST(timezone('UTC', arrived) AS DATE) AS ingested_day, count(*) AS "rows"
FROM (
  SELECT CASE WHEN contains(file_path, '/forex_daily_data/') THEN 'forex_daily_data'
              ELSE 'forex_historical_data' END AS table_name, TRY_CAST(ingested_at AS TIMESTAMPTZ) AS arrived
  FROM rate_snapshots
  WHERE contains(file_path, '/forex_daily_data/') OR contains(file_path, '/forex_historical_data/')
  UNION ALL SELECT 'macro_finance_monthly_data', ingested_at FROM macro_downloads
  UNION ALL SELECT 'price_bars', ingested_at FROM price_bars
)
GROUP BY ALL
"""

BACKTEST_TABLE_SQL = f"""
WITH {_LATEST}, {_PRICES},
rates_by_then AS (
  SELECT l.currency, l.exchange_date, n.exchange_date AS day, n.rate
  FROM latest l JOIN normalized n ON n.currency = l.currency AND n.exchange_date <= l.exchange_date
   AND CAST(timezone('UTC', n.ingested_at) AS DATE) <= l.exchange_date
  QUALIFY row_number() OVER (PARTITION BY l.currency, l.exchange_date, n.exchange_date
                             ORDER BY n.ingested_at DESC, n.rate DESC NULLS LAST) = 1
),
known AS (
  SELECT currency, exchange_date, max(day) AS known_rate_date, arg_max(rate, day) AS known_rate
  FROM rates_by_then WHERE rate IS NOT NULL GROUP BY ALL
),
prices_by_then AS (
  SELECT l.exchange_date, p.asset, p.market_date, p.value
  FROM (SELECT DISTINCT exchange_date FROM latest) l JOIN long_prices p ON p.market_date <= l.exchange_date
   AND CAST(timezone('UTC', CAST(p.ingested_at AS TIMESTAMPTZ)) AS DATE) <= l.exchange_date
  QUALIFY row_number() OVER (PARTITION BY l.exchange_date, p.asset, p.market_date
                             ORDER BY p.ingested_at DESC, p.value DESC NULLS LAST) = 1
),
priced AS (
  SELECT exchange_date,
         arg_max(value, market_date) FILTER (asset = 'GLD') AS gld,
         arg_max(value, market_date) FILTER (asset = 'USO') AS uso,
         arg_max(value, market_date) FILTER (asset = '^STOXX50E') AS stoxx50e,
         arg_max(value, market_date) FILTER (asset = '^TNX') AS us_10y_yield
  FROM prices_by_then WHERE value IS NOT NULL GROUP BY ALL
)
SELECT l.currency, l.exchange_date, known_rate, known_rate_date, gld, uso, stoxx50e, us_10y_yield,
       lead(l.exchange_date) OVER w AS next_date, lead(l.rate) OVER w AS next_rate
FROM latest l LEFT JOIN known USING (currency, exchange_date) LEFT JOIN priced USING (exchange_date)
WINDOW w AS (PARTITION BY l.currency ORDER BY l.exchange_date)
"""

CURRENCY_PEG_DETECTION_SQL = f"""
WITH {_LATEST},
spans AS (
  SELECT currency, exchange_date, count(r) OVER w AS window_rates,
         min(r) OVER w AS lowest_rate, max(r) OVER w AS highest_rate
  FROM (SELECT *, CASE WHEN rate > 0 AND NOT isnan(rate) THEN rate END AS r FROM latest)
  WINDOW w AS (PARTITION BY currency ORDER BY exchange_date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)
)
SELECT *, CASE WHEN window_rates >= 20 THEN highest_rate <= lowest_rate * (1 + 0.001) END AS pegged FROM spans
"""

ASSET_PRICES_IN_CURRENCY_SQL = f"""
WITH asof_rates AS ({ASOF_PRICES_FOR_RATES_SQL}),
quotes AS (
  SELECT exchange_date, currency, rate FROM asof_rates WHERE currency <> 'EUR'
  UNION ALL SELECT DISTINCT exchange_date, 'EUR', 1.0 FROM asof_rates
),
days AS (
  SELECT exchange_date, any_value(gld) AS gld, any_value(uso) AS uso, any_value(stoxx50e) AS stoxx50e,
         any_value(rate) FILTER (currency = 'USD' AND rate > 0 AND NOT isnan(rate)) AS usd
  FROM asof_rates GROUP BY ALL
)
SELECT exchange_date, currency,
       CASE WHEN q.rate > 0 AND NOT isnan(q.rate) AND gld > 0 THEN gld * q.rate / usd END AS gld,
       CASE WHEN q.rate > 0 AND NOT isnan(q.rate) AND uso > 0 THEN uso * q.rate / usd END AS uso,
       CASE WHEN q.rate > 0 AND NOT isnan(q.rate) AND stoxx50e > 0 THEN stoxx50e * q.rate END AS stoxx50e
FROM quotes q JOIN days USING (exchange_date)
"""
