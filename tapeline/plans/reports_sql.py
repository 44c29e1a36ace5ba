"""Reference SQL (DuckDB dialect) for the jobs in ``tapeline.plans.reports``, used by
the tests. Written independently of the Spark plans: plain as-of joins, pairs of
exchanges and time grids where the jobs use sliced scans and aggregates.
"""

from tapeline.plans.market_sql import CORRECTED

EVENT_VERSION_HISTORY = """
WITH own AS (
  SELECT rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm,
         CASE WHEN rec_type = 'T' THEN trade_price END AS trade_price, CASE WHEN rec_type = 'T' THEN trade_size END AS trade_size,
         CASE WHEN rec_type = 'Q' THEN bid_price END AS bid_price, CASE WHEN rec_type = 'Q' THEN bid_size END AS bid_size,
         CASE WHEN rec_type = 'Q' THEN ask_price END AS ask_price, CASE WHEN rec_type = 'Q' THEN ask_size END AS ask_size
  FROM market_events WHERE symbol IS NOT NULL AND exchange IS NOT NULL
),
arrived AS (
  SELECT * FROM own
  QUALIFY row_number() OVER (
    PARTITION BY rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm
    ORDER BY trade_price DESC NULLS LAST, trade_size DESC NULLS LAST, bid_price DESC NULLS LAST, bid_size DESC NULLS LAST,
             ask_price DESC NULLS LAST, ask_size DESC NULLS LAST) = 1
),
compared AS (
  SELECT *, row_number() OVER e = 1
         OR trade_price IS DISTINCT FROM lag(trade_price) OVER e OR trade_size IS DISTINCT FROM lag(trade_size) OVER e
         OR bid_price IS DISTINCT FROM lag(bid_price) OVER e OR bid_size IS DISTINCT FROM lag(bid_size) OVER e
         OR ask_price IS DISTINCT FROM lag(ask_price) OVER e OR ask_size IS DISTINCT FROM lag(ask_size) OVER e AS changed
  FROM arrived
  WINDOW e AS (PARTITION BY rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb ORDER BY arrival_tm)
)
SELECT rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb, CAST(row_number() OVER e AS INTEGER) AS version_nb,
       trade_price, trade_size, bid_price, bid_size, ask_price, ask_size,
       arrival_tm AS valid_from, lead(arrival_tm) OVER e AS valid_to
FROM compared WHERE changed
WINDOW e AS (PARTITION BY rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb ORDER BY arrival_tm)
"""

_SIDE = """
{side}_rows AS (
  SELECT * FROM market_events
  WHERE rec_type = 'T' AND symbol IS NOT NULL AND exchange IS NOT NULL AND {rows}
  QUALIFY row_number() OVER (
    PARTITION BY trade_dt, symbol, exchange, event_tm, event_seq_nb
    ORDER BY arrival_tm DESC, trade_price DESC NULLS LAST, trade_size DESC NULLS LAST) = 1
),
{side} AS (
  SELECT trade_dt, symbol, exchange,
         arg_max(struct_pack(p := trade_price), struct_pack(t := event_tm, s := event_seq_nb)).p AS c,
         max(trade_price) AS h, min(trade_price) AS l, CAST(coalesce(sum(trade_size), 0) AS BIGINT) AS v
  FROM {side}_rows GROUP BY ALL
)"""

DAILY_RESTATEMENTS = (
    "WITH " + _SIDE.format(side="published", rows="CAST(arrival_tm AS DATE) <= trade_dt") + ","
    + _SIDE.format(side="final", rows="true") + """
SELECT trade_dt, symbol, exchange, p.c AS published_close, f.c AS final_close, p.h AS published_high, f.h AS final_high,
       p.l AS published_low, f.l AS final_low, coalesce(p.v, 0) AS published_volume, f.v AS final_volume
FROM final f LEFT JOIN published p USING (trade_dt, symbol, exchange)
WHERE p.c IS DISTINCT FROM f.c OR p.h IS DISTINCT FROM f.h OR p.l IS DISTINCT FROM f.l OR coalesce(p.v, 0) <> f.v
""")

# One quote per exchange and instant: those replaced at their own instant never stand.
_STANDING = """,
standing AS (
  SELECT * FROM quotes
  QUALIFY row_number() OVER (PARTITION BY trade_dt, symbol, exchange, event_tm ORDER BY event_seq_nb DESC) = 1
),
venues AS (SELECT DISTINCT trade_dt, symbol, exchange FROM quotes)"""

CROSSED_MARKET_PERIODS = "WITH " + CORRECTED + _STANDING + """,
instants AS (SELECT DISTINCT trade_dt, symbol, event_tm FROM quotes),
probes AS (SELECT i.*, v.exchange FROM instants i JOIN venues v USING (trade_dt, symbol)),
seen AS (
  SELECT p.*, s.bid_price, s.ask_price
  FROM probes p ASOF LEFT JOIN standing s
    ON p.trade_dt = s.trade_dt AND p.symbol = s.symbol AND p.exchange = s.exchange AND p.event_tm >= s.event_tm
),
pairs AS (
  SELECT b.trade_dt, b.symbol, b.event_tm, max(b.bid_price - a.ask_price) AS widest
  FROM seen b JOIN seen a ON b.trade_dt = a.trade_dt AND b.symbol = a.symbol AND b.event_tm = a.event_tm
    AND b.exchange <> a.exchange
  GROUP BY ALL
),
state AS (
  SELECT trade_dt, symbol, event_tm, widest, coalesce(widest > 0, false) AS crossed
  FROM instants LEFT JOIN pairs USING (trade_dt, symbol, event_tm)
),
marked AS (
  SELECT *, crossed AND NOT coalesce(lag(crossed) OVER d, false) AS begins
  FROM state WINDOW d AS (PARTITION BY trade_dt, symbol ORDER BY event_tm)
),
numbered AS (
  SELECT *, sum(CAST(begins AS INTEGER)) OVER d AS period
  FROM marked WINDOW d AS (PARTITION BY trade_dt, symbol ORDER BY event_tm)
)
SELECT trade_dt, symbol, min(event_tm) AS start_tm, min(event_tm) FILTER (NOT crossed) AS end_tm,
       max(widest) FILTER (crossed) AS max_cross
FROM numbered WHERE period > 0 GROUP BY trade_dt, symbol, period
"""

TRADE_THROUGHS = "WITH " + CORRECTED + _STANDING + """,
probes AS (
  SELECT t.*, v.exchange AS venue FROM trades t JOIN venues v USING (trade_dt, symbol) WHERE v.exchange <> t.exchange
),
seen AS (
  SELECT p.*, s.bid_price, s.ask_price
  FROM probes p ASOF LEFT JOIN standing s
    ON p.trade_dt = s.trade_dt AND p.symbol = s.symbol AND p.venue = s.exchange AND p.event_tm >= s.event_tm
),
sides AS (
  SELECT *, 'ask' AS side, ask_price AS best_price, trade_price - ask_price AS excess FROM seen WHERE ask_price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY trade_dt, symbol, exchange, event_tm, event_seq_nb ORDER BY ask_price, venue) = 1
  UNION ALL
  SELECT *, 'bid', bid_price, bid_price - trade_price FROM seen WHERE bid_price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY trade_dt, symbol, exchange, event_tm, event_seq_nb ORDER BY bid_price DESC, venue) = 1
)
SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, side, trade_price, trade_size, best_price, venue AS best_exchange, excess
FROM sides WHERE excess > 0
"""

EXECUTION_QUALITY_REPORT = "WITH " + CORRECTED + """,
standing AS (
  SELECT * FROM quotes WHERE bid_price IS NOT NULL AND ask_price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY trade_dt, symbol, exchange, event_tm ORDER BY event_seq_nb DESC) = 1
),
counted AS (
  SELECT t.*, 2 * t.trade_price - (m.bid_price + m.ask_price) AS cost, t.event_tm + INTERVAL 5 MINUTES AS later_tm
  FROM trades t ASOF JOIN standing m
    ON t.trade_dt = m.trade_dt AND t.symbol = m.symbol AND t.exchange = m.exchange AND t.event_tm >= m.event_tm
  WHERE t.trade_price IS NOT NULL AND t.trade_size IS NOT NULL
),
both_costs AS (
  SELECT c.*, CAST(sign(c.cost) AS INTEGER) AS side, 2 * c.trade_price - (n.bid_price + n.ask_price) AS later_cost
  FROM counted c ASOF JOIN standing n
    ON c.trade_dt = n.trade_dt AND c.symbol = n.symbol AND c.exchange = n.exchange AND c.later_tm >= n.event_tm
)
SELECT trade_dt, symbol, exchange, count(*) AS trades,
       CAST(coalesce(sum(trade_size) FILTER (side = 1), 0) AS BIGINT) AS buy_volume,
       CAST(coalesce(sum(trade_size) FILTER (side = -1), 0) AS BIGINT) AS sell_volume,
       CASE WHEN sum(trade_size) <> 0 THEN CAST(sum(side * cost * trade_size) AS DOUBLE) / sum(trade_size) END AS effective_spread,
       CASE WHEN sum(trade_size) <> 0 THEN CAST(sum(side * later_cost * trade_size) AS DOUBLE) / sum(trade_size) END AS realized_spread
FROM both_costs GROUP BY ALL
"""

REALIZED_VOLATILITY = "WITH " + CORRECTED + """,
grid AS (
  SELECT trade_dt, unnest(generate_series(session_open, session_close, INTERVAL 5 MINUTES)) AS tick
  FROM trading_days WHERE is_open AND session_open IS NOT NULL AND session_close IS NOT NULL
),
priced AS (
  SELECT * FROM trades WHERE trade_price > 0
  QUALIFY row_number() OVER (PARTITION BY trade_dt, symbol, exchange, event_tm ORDER BY event_seq_nb DESC) = 1
),
points AS (SELECT s.*, g.tick FROM (SELECT DISTINCT trade_dt, symbol, exchange FROM priced) s JOIN grid g USING (trade_dt)),
sampled AS (
  SELECT p.*, t.trade_price FROM points p ASOF JOIN priced t
    ON p.trade_dt = t.trade_dt AND p.symbol = t.symbol AND p.exchange = t.exchange AND p.tick >= t.event_tm
),
moves AS (
  SELECT *, ln(CAST(trade_price AS DOUBLE) / lag(CAST(trade_price AS DOUBLE))
               OVER (PARTITION BY trade_dt, symbol, exchange ORDER BY tick)) AS move
  FROM sampled
)
SELECT trade_dt, symbol, exchange, CAST(count(move) AS INTEGER) AS returns, sqrt(sum(move * move)) AS realized_vol
FROM moves GROUP BY ALL HAVING count(move) > 0
"""

QUOTE_STALENESS = "WITH " + CORRECTED + """,
inside AS (
  SELECT q.*, lag(event_tm) OVER (PARTITION BY trade_dt, symbol, exchange ORDER BY event_tm, event_seq_nb) AS before
  FROM quotes q JOIN trading_days d USING (trade_dt)
  WHERE is_open AND event_tm BETWEEN session_open AND session_close
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY trade_dt, symbol, exchange ORDER BY event_tm - before DESC NULLS LAST, before) AS r
  FROM inside
)
SELECT trade_dt, symbol, exchange, count(*) AS quotes, min(event_tm) AS first_quote_tm, max(event_tm) AS last_quote_tm,
       max(CASE WHEN r = 1 THEN datediff('microsecond', before, event_tm) END) AS longest_gap_us,
       max(CASE WHEN r = 1 THEN before END) AS gap_start,
       max(CASE WHEN r = 1 AND before IS NOT NULL THEN event_tm END) AS gap_end
FROM ranked GROUP BY ALL
"""

OVERNIGHT_GAPS = "WITH " + CORRECTED + """,
opens AS (
  SELECT trade_dt, symbol, exchange,
         arg_min(struct_pack(p := trade_price), struct_pack(t := event_tm, s := event_seq_nb)).p AS open_price
  FROM trades GROUP BY ALL
)
SELECT o.trade_dt, o.symbol, o.exchange, o.open_price, c.trade_dt AS close_dt, c.close_price,
       o.open_price - c.close_price AS gap,
       CASE WHEN c.close_price <> 0
            THEN 100 * CAST(o.open_price - c.close_price AS DOUBLE) / CAST(c.close_price AS DOUBLE) END AS gap_pct
FROM opens o JOIN sessions s USING (trade_dt)
JOIN closes c ON c.trade_dt = s.prior_dt AND c.symbol = o.symbol AND c.exchange = o.exchange
"""

SYMBOL_REPORT = "WITH " + CORRECTED + """,
daily AS (
  SELECT trade_dt, symbol,
         arg_min(struct_pack(p := trade_price), struct_pack(t := event_tm, s := event_seq_nb, e := exchange)).p AS open,
         max(trade_price) AS high, min(trade_price) AS low,
         arg_max(struct_pack(p := trade_price), struct_pack(t := event_tm, s := event_seq_nb, e := exchange)).p AS close,
         CAST(coalesce(sum(trade_size), 0) AS BIGINT) AS volume,
         CASE WHEN sum(trade_size) FILTER (trade_price IS NOT NULL) <> 0
              THEN CAST(sum(trade_price * trade_size) AS DOUBLE) / sum(trade_size) FILTER (trade_price IS NOT NULL) END AS vwap,
         count(*) AS trades
  FROM trades GROUP BY ALL
),
quoted AS (SELECT trade_dt, symbol, count(*) AS quotes FROM quotes GROUP BY ALL)
SELECT d.trade_dt, d.symbol, d.open, d.high, d.low, d.close, d.volume, d.vwap, d.trades, coalesce(q.quotes, 0) AS quotes,
       p.close AS prior_close, d.close - p.close AS change
FROM daily d JOIN sessions s ON s.trade_dt = d.trade_dt
LEFT JOIN quoted q ON q.trade_dt = d.trade_dt AND q.symbol = d.symbol
LEFT JOIN daily p ON p.trade_dt = s.prior_dt AND p.symbol = d.symbol
"""

MARKET_BETA = "WITH " + CORRECTED + """,
returns AS (
  SELECT c.trade_dt, c.symbol, c.exchange, CAST(c.close_price AS DOUBLE) / CAST(p.close_price AS DOUBLE) - 1 AS own
  FROM closes c JOIN sessions s ON s.trade_dt = c.trade_dt
  JOIN closes p ON p.trade_dt = s.prior_dt AND p.symbol = c.symbol AND p.exchange = c.exchange
  WHERE c.close_price > 0 AND p.close_price > 0
),
compared AS (SELECT *, avg(own) OVER (PARTITION BY trade_dt) AS market FROM returns)
SELECT symbol, exchange, count(*) AS returns,
       CASE WHEN min(market) < max(market) THEN regr_slope(own, market) END AS beta,
       CASE WHEN min(market) < max(market) AND min(own) < max(own) THEN corr(own, market) END AS correlation
FROM compared GROUP BY ALL
"""
