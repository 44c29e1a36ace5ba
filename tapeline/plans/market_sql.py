"""Reference SQL (DuckDB dialect) for the market jobs, used by the tests.

Each constant states in plain SQL what a job returns, over the input tables
registered as views under their own names (``market_events``,
``trading_days``). It is written independently of the Spark plans: as-of
matches use ``ASOF LEFT JOIN`` and moving averages a range-framed window,
where the jobs use sliced scans.
"""

# Latest version of every event with a known symbol and exchange. Prices are
# wrapped in a struct inside arg_max/arg_min so that a last trade with a null
# price yields null rather than being skipped.
CORRECTED = """
ev AS (SELECT * FROM market_events WHERE symbol IS NOT NULL AND exchange IS NOT NULL),
trades AS (
  SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, trade_price, trade_size
  FROM ev WHERE rec_type = 'T'
  QUALIFY row_number() OVER (
    PARTITION BY trade_dt, symbol, exchange, event_tm, event_seq_nb
    ORDER BY arrival_tm DESC, trade_price DESC NULLS LAST, trade_size DESC NULLS LAST) = 1
),
quotes AS (
  SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, bid_price, bid_size, ask_price, ask_size
  FROM ev WHERE rec_type = 'Q'
  QUALIFY row_number() OVER (
    PARTITION BY trade_dt, symbol, exchange, event_tm, event_seq_nb
    ORDER BY arrival_tm DESC, bid_price DESC NULLS LAST, bid_size DESC NULLS LAST,
             ask_price DESC NULLS LAST, ask_size DESC NULLS LAST) = 1
),
sessions AS (
  SELECT trade_dt, lag(trade_dt) OVER (ORDER BY trade_dt) AS prior_dt,
         lead(trade_dt) OVER (ORDER BY trade_dt) AS next_dt
  FROM (SELECT trade_dt FROM trades UNION SELECT trade_dt FROM quotes)
),
closes AS (
  SELECT trade_dt, symbol, exchange,
         arg_max(struct_pack(p := trade_price), struct_pack(t := event_tm, s := event_seq_nb)).p AS close_price
  FROM trades GROUP BY ALL
)
"""

LATEST_TRADE_VERSIONS = "WITH " + CORRECTED + " SELECT * FROM trades"

LATEST_QUOTE_VERSIONS = "WITH " + CORRECTED + " SELECT * FROM quotes"

TRADE_MOVING_AVG = "WITH " + CORRECTED + """
SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, trade_price,
       CAST(sum(trade_price) OVER w AS DOUBLE) / count(trade_price) OVER w AS mov_avg_pr
FROM trades
WINDOW w AS (PARTITION BY trade_dt, symbol, exchange ORDER BY event_tm
             RANGE BETWEEN INTERVAL 30 MINUTES PRECEDING AND CURRENT ROW)
"""

SYMBOL_MOVING_AVG = "WITH " + CORRECTED + """
SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, trade_price,
       CAST(sum(trade_price) OVER w AS DOUBLE) / count(trade_price) OVER w AS last_pr
FROM trades
WINDOW w AS (PARTITION BY trade_dt, symbol ORDER BY event_tm
             RANGE BETWEEN INTERVAL 30 MINUTES PRECEDING AND CURRENT ROW)
"""

PRIOR_DAY_CLOSE = "WITH " + CORRECTED + """
SELECT s.next_dt AS trade_dt, c.symbol, c.exchange, c.trade_dt AS close_dt, c.close_price
FROM closes c JOIN sessions s USING (trade_dt) WHERE s.next_dt IS NOT NULL
"""

ENRICHED_QUOTES = "WITH " + CORRECTED + """,
averaged AS (
  SELECT *, CAST(sum(trade_price) OVER w AS DOUBLE) / count(trade_price) OVER w AS mov_avg_pr
  FROM trades
  WINDOW w AS (PARTITION BY trade_dt, symbol, exchange ORDER BY event_tm
               RANGE BETWEEN INTERVAL 30 MINUTES PRECEDING AND CURRENT ROW)
),
instants AS (
  SELECT * FROM averaged
  QUALIFY row_number() OVER (PARTITION BY trade_dt, symbol, exchange, event_tm ORDER BY event_seq_nb DESC) = 1
)
SELECT q.trade_dt, q.symbol, q.event_tm, q.event_seq_nb, q.exchange,
       q.bid_price, q.bid_size, q.ask_price, q.ask_size,
       t.trade_price AS last_trade_price, t.mov_avg_pr AS last_mov_avg_pr,
       q.bid_price - c.close_price AS bid_pr_mv, q.ask_price - c.close_price AS ask_pr_mv
FROM quotes q
ASOF LEFT JOIN instants t
  ON q.trade_dt = t.trade_dt AND q.symbol = t.symbol AND q.exchange = t.exchange AND q.event_tm >= t.event_tm
JOIN sessions d ON d.trade_dt = q.trade_dt
LEFT JOIN closes c ON c.trade_dt = d.prior_dt AND c.symbol = q.symbol AND c.exchange = q.exchange
"""

ASOF_LAST_TRADE = "WITH " + CORRECTED + """,
instants AS (
  SELECT * FROM trades
  QUALIFY row_number() OVER (PARTITION BY trade_dt, symbol, exchange, event_tm ORDER BY event_seq_nb DESC) = 1
)
SELECT q.trade_dt, q.symbol, q.exchange, q.event_tm, q.event_seq_nb, q.bid_price, q.ask_price,
       t.trade_price AS last_trade_price, t.event_tm AS last_trade_tm, t.event_seq_nb AS last_trade_seq_nb
FROM quotes q
ASOF LEFT JOIN instants t
  ON q.trade_dt = t.trade_dt AND q.symbol = t.symbol AND q.exchange = t.exchange AND q.event_tm >= t.event_tm
"""

TRADE_PREVAILING_QUOTE = "WITH " + CORRECTED + """,
instants AS (
  SELECT * FROM quotes
  QUALIFY row_number() OVER (PARTITION BY trade_dt, symbol, exchange, event_tm ORDER BY event_seq_nb DESC) = 1
)
SELECT t.trade_dt, t.symbol, t.exchange, t.event_tm, t.event_seq_nb, t.trade_price,
       q.bid_price, q.ask_price, CAST((q.bid_price + q.ask_price) / 2 AS DOUBLE) AS mid
FROM trades t
ASOF LEFT JOIN instants q
  ON t.trade_dt = q.trade_dt AND t.symbol = q.symbol AND t.exchange = q.exchange AND t.event_tm >= q.event_tm
"""

QUOTE_PRICE_MOVEMENT = "WITH " + CORRECTED + """
SELECT q.trade_dt, q.symbol, q.exchange, q.event_tm, q.event_seq_nb, q.bid_price, q.ask_price,
       c.close_price, q.bid_price - c.close_price AS bid_pr_mv, q.ask_price - c.close_price AS ask_pr_mv
FROM quotes q
JOIN sessions d ON d.trade_dt = q.trade_dt
LEFT JOIN closes c ON c.trade_dt = d.prior_dt AND c.symbol = q.symbol AND c.exchange = q.exchange
"""

DAILY_CLOSE_PRICES = "WITH " + CORRECTED + """
SELECT trade_dt, symbol, exchange,
       arg_max(struct_pack(p := trade_price), struct_pack(t := event_tm, s := event_seq_nb)).p AS close_price,
       max(event_tm) AS close_tm, count(*) AS trades
FROM trades GROUP BY ALL
"""

DAILY_OHLCV = "WITH " + CORRECTED + """
SELECT trade_dt, symbol, exchange,
       arg_min(struct_pack(p := trade_price), struct_pack(t := event_tm, s := event_seq_nb)).p AS open,
       max(trade_price) AS high, min(trade_price) AS low,
       arg_max(struct_pack(p := trade_price), struct_pack(t := event_tm, s := event_seq_nb)).p AS close,
       CAST(sum(trade_size) AS BIGINT) AS volume, count(*) AS trades
FROM trades GROUP BY ALL
"""

DAILY_VWAP = "WITH " + CORRECTED + """
SELECT trade_dt, symbol, exchange, CAST(sum(trade_size) AS BIGINT) AS volume,
       CASE WHEN sum(trade_size) <> 0
            THEN CAST(sum(trade_price * trade_size) AS DOUBLE) / sum(trade_size) END AS vwap
FROM trades GROUP BY ALL
"""

LAST_QUOTE_OF_DAY = "WITH " + CORRECTED + """
SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, bid_price, bid_size, ask_price, ask_size
FROM quotes
QUALIFY row_number() OVER (PARTITION BY trade_dt, symbol, exchange ORDER BY event_tm DESC, event_seq_nb DESC) = 1
"""

CROSSED_QUOTES = "WITH " + CORRECTED + """
SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, bid_price, ask_price,
       ask_price - bid_price AS spread,
       CASE WHEN bid_price > ask_price THEN 'crossed' ELSE 'locked' END AS state
FROM quotes WHERE bid_price >= ask_price
"""

QUOTE_SPREAD_STATS = "WITH " + CORRECTED + """
SELECT trade_dt, symbol, exchange, count(*) AS quotes,
       CAST(sum(ask_price - bid_price) AS DOUBLE) / count(ask_price - bid_price) AS avg_spread,
       min(ask_price - bid_price) AS min_spread, max(ask_price - bid_price) AS max_spread,
       count(*) FILTER (WHERE ask_price - bid_price < 0) AS crossed,
       count(*) FILTER (WHERE ask_price - bid_price = 0) AS locked
FROM quotes GROUP BY ALL
"""

TOP_SYMBOLS_BY_VOLUME = "WITH " + CORRECTED + """
SELECT trade_dt, CAST(volume_rank AS INTEGER) AS volume_rank, symbol, volume FROM (
  SELECT trade_dt, symbol, CAST(sum(trade_size) AS BIGINT) AS volume,
         row_number() OVER (PARTITION BY trade_dt ORDER BY sum(trade_size) DESC, symbol ASC) AS volume_rank
  FROM trades GROUP BY trade_dt, symbol
) WHERE volume_rank <= 10
"""

TRADE_BARS_30MIN = "WITH " + CORRECTED + """
SELECT time_bucket(INTERVAL 30 MINUTES, event_tm) AS bar_start, symbol, exchange,
       count(*) AS trades, CAST(sum(trade_size) AS BIGINT) AS volume,
       arg_min(struct_pack(p := trade_price), struct_pack(t := event_tm, s := event_seq_nb)).p AS first_price,
       arg_max(struct_pack(p := trade_price), struct_pack(t := event_tm, s := event_seq_nb)).p AS last_price,
       CAST(sum(trade_price) AS DOUBLE) / count(trade_price) AS avg_price
FROM trades GROUP BY ALL
"""

PRIOR_SESSION_CALENDAR = """
SELECT trade_dt, is_open,
       max(CASE WHEN is_open THEN trade_dt END) OVER (ORDER BY trade_dt ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_open_dt,
       min(CASE WHEN is_open THEN trade_dt END) OVER (ORDER BY trade_dt ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_open_dt
FROM trading_days
"""

COLLECT_PRICE_VERSIONS = """
SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb,
       coalesce(list_sort(list_distinct(list(trade_price) FILTER (WHERE trade_price IS NOT NULL))), []) AS trade_prices,
       count(*) AS versions
FROM market_events WHERE rec_type = 'T' AND symbol IS NOT NULL AND exchange IS NOT NULL
GROUP BY ALL
"""

LATE_ARRIVAL_REPORT = """
SELECT trade_dt, exchange, CAST(date_diff('day', trade_dt, CAST(arrival_tm AS DATE)) AS INTEGER) AS days_late,
       count(*) AS rows,
       count(DISTINCT (rec_type, symbol, event_tm, event_seq_nb)) AS events
FROM market_events WHERE exchange IS NOT NULL
GROUP BY ALL
"""

APPROX_DISTINCT_SYMBOLS = """
SELECT trade_dt, exchange, count(DISTINCT symbol) AS symbols
FROM market_events WHERE symbol IS NOT NULL AND exchange IS NOT NULL
GROUP BY ALL
"""

_OWN = """
CASE WHEN rec_type = 'T' THEN trade_price ELSE bid_price END AS p1,
CASE WHEN rec_type = 'T' THEN trade_size ELSE bid_size END AS s1,
CASE WHEN rec_type <> 'T' THEN ask_price END AS p2,
CASE WHEN rec_type <> 'T' THEN ask_size END AS s2
"""

EOD_LOAD = """
SELECT rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb,
       CASE WHEN rec_type = 'T' THEN trade_price END AS trade_price,
       CASE WHEN rec_type = 'T' THEN trade_size END AS trade_size,
       CASE WHEN rec_type <> 'T' THEN bid_price END AS bid_price,
       CASE WHEN rec_type <> 'T' THEN bid_size END AS bid_size,
       CASE WHEN rec_type <> 'T' THEN ask_price END AS ask_price,
       CASE WHEN rec_type <> 'T' THEN ask_size END AS ask_size,
       arrival_tm
FROM (SELECT *, """ + _OWN + """ FROM market_events
      WHERE symbol IS NOT NULL AND exchange IS NOT NULL AND partition IN ('T', 'Q'))
QUALIFY row_number() OVER (
  PARTITION BY rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb
  ORDER BY arrival_tm DESC, p1 DESC NULLS LAST, s1 DESC NULLS LAST, p2 DESC NULLS LAST, s2 DESC NULLS LAST) = 1
"""

ATTACH_PRICE_VERSIONS = """
WITH t AS (SELECT * FROM market_events WHERE rec_type = 'T' AND symbol IS NOT NULL AND exchange IS NOT NULL)
SELECT t.trade_dt, t.symbol, t.exchange, t.event_tm, t.event_seq_nb, t.trade_price, s.trade_prices
FROM t JOIN (
  SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb,
         coalesce(list_sort(list_distinct(list(trade_price) FILTER (WHERE trade_price IS NOT NULL))), []) AS trade_prices
  FROM t GROUP BY ALL
) s USING (trade_dt, symbol, exchange, event_tm, event_seq_nb)
"""

CORRECTION_AUDIT = """
WITH ev AS (SELECT *, """ + _OWN + """ FROM market_events WHERE symbol IS NOT NULL AND exchange IS NOT NULL),
ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb
           ORDER BY arrival_tm, p1 NULLS FIRST, s1 NULLS FIRST, p2 NULLS FIRST, s2 NULLS FIRST) AS up,
         row_number() OVER (PARTITION BY rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb
           ORDER BY arrival_tm DESC, p1 DESC NULLS LAST, s1 DESC NULLS LAST, p2 DESC NULLS LAST, s2 DESC NULLS LAST) AS down
  FROM ev
)
SELECT rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb,
       count(*) AS versions,
       count(DISTINCT (trade_price, trade_size, bid_price, bid_size, ask_price, ask_size)) AS distinct_values,
       max(p1) FILTER (WHERE up = 1) AS first_price,
       max(p1) FILTER (WHERE down = 1) AS final_price,
       min(arrival_tm) AS first_arrival, max(arrival_tm) AS last_arrival
FROM ranked GROUP BY ALL
HAVING count(DISTINCT (trade_price, trade_size, bid_price, bid_size, ask_price, ask_size)) > 1
"""

RESEND_REPORT = """
WITH ev AS (SELECT * FROM market_events WHERE symbol IS NOT NULL AND exchange IS NOT NULL),
classified AS (
  SELECT e.batch_id, e.arrival_tm,
         CASE
           WHEN NOT EXISTS (
             SELECT 1 FROM ev o WHERE o.rec_type = e.rec_type AND o.trade_dt = e.trade_dt AND o.symbol = e.symbol
               AND o.exchange = e.exchange AND o.event_tm = e.event_tm AND o.event_seq_nb = e.event_seq_nb
               AND o.arrival_tm < e.arrival_tm) THEN 'new'
           WHEN EXISTS (
             SELECT 1 FROM ev o WHERE o.rec_type = e.rec_type AND o.trade_dt = e.trade_dt AND o.symbol = e.symbol
               AND o.exchange = e.exchange AND o.event_tm = e.event_tm AND o.event_seq_nb = e.event_seq_nb
               AND o.arrival_tm < e.arrival_tm
               AND o.trade_price IS NOT DISTINCT FROM e.trade_price AND o.trade_size IS NOT DISTINCT FROM e.trade_size
               AND o.bid_price IS NOT DISTINCT FROM e.bid_price AND o.bid_size IS NOT DISTINCT FROM e.bid_size
               AND o.ask_price IS NOT DISTINCT FROM e.ask_price AND o.ask_size IS NOT DISTINCT FROM e.ask_size) THEN 'resend'
           ELSE 'changed'
         END AS kind
  FROM ev e
)
SELECT batch_id, max(arrival_tm) AS arrival_tm, count(*) AS rows,
       count(*) FILTER (WHERE kind = 'new') AS new_events,
       count(*) FILTER (WHERE kind = 'resend') AS resends,
       count(*) FILTER (WHERE kind = 'changed') AS changed
FROM classified GROUP BY batch_id
"""

LANDING_VALIDATION = """
SELECT 'partition_mismatch' AS rule, count(*) FILTER (WHERE partition IS DISTINCT FROM rec_type) AS violations FROM market_events
UNION ALL SELECT 'null_key', count(*) FILTER (WHERE symbol IS NULL OR exchange IS NULL) FROM market_events
UNION ALL SELECT 'trade_missing_price', count(*) FILTER (WHERE rec_type = 'T' AND (trade_price IS NULL OR trade_size IS NULL)) FROM market_events
UNION ALL SELECT 'trade_has_quote', count(*) FILTER (WHERE rec_type = 'T' AND (bid_price IS NOT NULL OR bid_size IS NOT NULL OR ask_price IS NOT NULL OR ask_size IS NOT NULL)) FROM market_events
UNION ALL SELECT 'quote_missing_side', count(*) FILTER (WHERE rec_type = 'Q' AND (bid_price IS NULL OR bid_size IS NULL OR ask_price IS NULL OR ask_size IS NULL)) FROM market_events
UNION ALL SELECT 'quote_has_trade', count(*) FILTER (WHERE rec_type = 'Q' AND (trade_price IS NOT NULL OR trade_size IS NOT NULL)) FROM market_events
UNION ALL SELECT 'crossed_quote', count(*) FILTER (WHERE rec_type = 'Q' AND bid_price > ask_price) FROM market_events
UNION ALL SELECT 'nonpositive', count(*) FILTER (WHERE trade_price <= 0 OR trade_size <= 0 OR bid_price <= 0 OR bid_size <= 0 OR ask_price <= 0 OR ask_size <= 0) FROM market_events
UNION ALL SELECT 'exact_repeat', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM market_events)) FROM market_events
"""

SYMBOL_DAILY_ACTIVITY = """
WITH raw AS (SELECT trade_dt, symbol, exchange, count(*) AS raw_rows FROM market_events GROUP BY ALL),
kept AS (
  SELECT trade_dt, symbol, exchange,
         count(DISTINCT (event_tm, event_seq_nb)) FILTER (WHERE rec_type = 'T') AS trades,
         count(DISTINCT (event_tm, event_seq_nb)) FILTER (WHERE rec_type = 'Q') AS quotes
  FROM market_events WHERE symbol IS NOT NULL AND exchange IS NOT NULL GROUP BY ALL
)
SELECT r.trade_dt, r.symbol, r.exchange, r.raw_rows, coalesce(k.trades, 0) AS trades, coalesce(k.quotes, 0) AS quotes,
       r.raw_rows / sum(r.raw_rows) OVER (PARTITION BY r.trade_dt) AS share
FROM raw r LEFT JOIN kept k
  ON r.trade_dt = k.trade_dt AND r.symbol IS NOT DISTINCT FROM k.symbol AND r.exchange IS NOT DISTINCT FROM k.exchange
"""

LAST_KNOWN_CLOSE = "WITH " + CORRECTED + """
SELECT s.trade_dt, c.symbol, c.exchange, c.trade_dt AS close_dt, c.close_price,
       CAST((SELECT count(*) FROM sessions g WHERE g.trade_dt > c.trade_dt AND g.trade_dt < s.trade_dt) AS INTEGER) AS gap_sessions
FROM sessions s JOIN closes c ON c.trade_dt < s.trade_dt
QUALIFY row_number() OVER (PARTITION BY s.trade_dt, c.symbol, c.exchange ORDER BY c.trade_dt DESC) = 1
"""

PRIOR_DAY_CLOSE_TRAILING_AVG = "WITH " + CORRECTED + """,
averaged AS (
  SELECT *, CAST(sum(trade_price) OVER w AS DOUBLE) / count(trade_price) OVER w AS last_pr
  FROM trades
  WINDOW w AS (PARTITION BY trade_dt, symbol ORDER BY event_tm
               RANGE BETWEEN INTERVAL 30 MINUTES PRECEDING AND CURRENT ROW)
),
trail AS (
  SELECT trade_dt, symbol, exchange, arg_max({'p': last_pr}, (event_tm, event_seq_nb)).p AS close_price
  FROM averaged GROUP BY ALL
)
SELECT s.next_dt AS trade_dt, t.symbol, t.exchange, t.trade_dt AS close_dt, t.close_price
FROM trail t JOIN sessions s USING (trade_dt) WHERE s.next_dt IS NOT NULL
"""

QUOTE_TRADE_TIMELINE = "WITH " + CORRECTED + """,
averaged AS (
  SELECT *, CAST(sum(trade_price) OVER w AS DOUBLE) / count(trade_price) OVER w AS mov_avg_pr
  FROM trades
  WINDOW w AS (PARTITION BY trade_dt, symbol, exchange ORDER BY event_tm
               RANGE BETWEEN INTERVAL 30 MINUTES PRECEDING AND CURRENT ROW)
),
timeline AS (
  SELECT 'T' AS rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb, trade_price,
         NULL::DECIMAL(18,6) AS bid_price, NULL::DECIMAL(18,6) AS ask_price, mov_avg_pr,
         {'p': trade_price, 'm': mov_avg_pr} AS last_trade, 0 AS kind
  FROM averaged
  UNION ALL
  SELECT 'Q', trade_dt, symbol, exchange, event_tm, event_seq_nb, NULL, bid_price, ask_price, NULL, NULL, 1 FROM quotes
)
SELECT rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb, trade_price, bid_price, ask_price,
       filled.p AS last_trade_price, filled.m AS last_mov_avg_pr
FROM (
  SELECT *, last_value(last_trade IGNORE NULLS) OVER (
    PARTITION BY trade_dt, symbol, exchange ORDER BY event_tm, kind, event_seq_nb
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled
  FROM timeline
)
"""

BEST_BID_OFFER = "WITH " + CORRECTED + """,
venues AS (SELECT DISTINCT trade_dt, symbol, exchange AS venue FROM quotes),
probes AS (
  SELECT q.trade_dt, q.symbol, q.exchange, q.event_tm, q.event_seq_nb, v.venue
  FROM quotes q JOIN venues v ON v.trade_dt = q.trade_dt AND v.symbol = q.symbol AND v.venue <> q.exchange
),
instants AS (
  SELECT * FROM quotes
  QUALIFY row_number() OVER (PARTITION BY trade_dt, symbol, exchange, event_tm ORDER BY event_seq_nb DESC) = 1
),
others AS (
  SELECT p.trade_dt, p.symbol, p.exchange, p.event_tm, p.event_seq_nb, i.bid_price, i.ask_price,
         i.event_tm IS NOT NULL AS seen
  FROM probes p ASOF LEFT JOIN instants i
    ON p.trade_dt = i.trade_dt AND p.symbol = i.symbol AND p.venue = i.exchange AND p.event_tm >= i.event_tm
),
all_sides AS (
  SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, bid_price, ask_price, true AS seen FROM quotes
  UNION ALL SELECT * FROM others
)
SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, max(bid_price) AS best_bid, min(ask_price) AS best_ask,
       CAST(count(*) FILTER (WHERE seen) AS INTEGER) AS exchanges
FROM all_sides GROUP BY ALL
"""

QUOTES_WITHOUT_TRADE = """
SELECT trade_dt, symbol, exchange, count(*) AS quotes,
       count(*) FILTER (WHERE last_trade_price IS NULL) AS no_trade,
       count(*) FILTER (WHERE bid_pr_mv IS NULL) AS no_close
FROM (""" + ENRICHED_QUOTES + """) GROUP BY ALL
"""

PREVIEW_ENRICHED_QUOTES = "SELECT * FROM (" + ENRICHED_QUOTES + """)
ORDER BY trade_dt, symbol, exchange, event_tm, event_seq_nb LIMIT 20
"""

ENRICH_QUOTES_FOR_DAY = "SELECT * FROM (" + ENRICHED_QUOTES + """)
WHERE trade_dt = (SELECT max(trade_dt) FROM market_events)
"""

SELECT_TRADES_FOR_DAY = """
SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, trade_price FROM market_events
WHERE partition = 'T' AND trade_dt = (SELECT max(trade_dt) FROM market_events)
"""

INTRADAY_VOLUME_PROFILE = "WITH " + CORRECTED + """,
bars AS (
  SELECT trade_dt, symbol, exchange, strftime(time_bucket(INTERVAL 30 MINUTES, event_tm), '%H:%M') AS bar_time,
         sum(trade_size) AS v
  FROM trades GROUP BY ALL
),
days AS (SELECT trade_dt, symbol, exchange, sum(trade_size) AS dv FROM trades GROUP BY ALL HAVING sum(trade_size) <> 0),
counts AS (SELECT symbol, exchange, count(*) AS sessions FROM days GROUP BY ALL)
SELECT b.symbol, b.exchange, b.bar_time, c.sessions, sum(b.v / d.dv) / c.sessions AS avg_volume_share
FROM bars b JOIN days d USING (trade_dt, symbol, exchange) JOIN counts c USING (symbol, exchange)
GROUP BY b.symbol, b.exchange, b.bar_time, c.sessions
"""

REGULAR_HOURS_QUOTES = "SELECT e.* FROM (" + ENRICHED_QUOTES + """) e
JOIN trading_days d ON d.trade_dt = e.trade_dt
WHERE d.is_open AND e.event_tm >= d.session_open AND e.event_tm <= d.session_close
"""
