"""Reference SQL (DuckDB dialect) for the jobs whose results SQL can state.

Each entry computes the same rows as the job of the same name, over the
landed tables registered as views under their own names.  The recurrences
(EMA, MACD signal, RSI) are written as recursive CTEs over each series' row
number: the running mean ``e += (x - e) / i`` for the first ``n`` rows seeds
an EMA with the mean of its first ``n`` values.  Tests run both sides and
compare them with a tolerance for floating-point summation order.
"""

from __future__ import annotations

# Clean daily bars: typed, NaN as null, latest fetch per (symbol, day), ambiguous days dropped.
# NaN is tested as "neither finite nor infinite": isnan() can be folded away from Parquet statistics.
CLEAN_BARS_CTE = """
typed AS (
  SELECT symbol, date,
    CASE WHEN NOT isfinite(open) AND NOT isinf(open) THEN NULL ELSE open END AS open,
    CASE WHEN NOT isfinite(high) AND NOT isinf(high) THEN NULL ELSE high END AS high,
    CASE WHEN NOT isfinite(low) AND NOT isinf(low) THEN NULL ELSE low END AS low,
    CASE WHEN NOT isfinite(close) AND NOT isinf(close) THEN NULL ELSE close END AS close,
    CASE WHEN NOT isfinite(volume) AND NOT isinf(volume) THEN NULL ELSE volume END AS volume,
    fetched_at,
    CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS ts
  FROM bar_history
),
latest AS (
  SELECT symbol, ts, max(fetched_at) AS fa FROM typed WHERE ts IS NOT NULL GROUP BY symbol, ts
),
top_rows AS (
  SELECT DISTINCT t.symbol, t.ts, t.date, t.open, t.high, t.low, t.close, t.volume, t.fetched_at
  FROM typed t JOIN latest l ON t.symbol = l.symbol AND t.ts = l.ts AND t.fetched_at = l.fa
),
clean AS (
  SELECT symbol, ts, open, high, low, close, volume, fetched_at FROM top_rows
  QUALIFY count(*) OVER (PARTITION BY symbol, ts) = 1
)"""

# Indicator recurrences over bars with a close, numbered from 0 per symbol.
INDICATORS_CTE = CLEAN_BARS_CTE + """,
s AS (
  SELECT symbol, ts, close, row_number() OVER (PARTITION BY symbol ORDER BY ts) - 1 AS i
  FROM clean WHERE close IS NOT NULL
),
rec AS (
  SELECT symbol, i, close, close AS e12, close AS e26, CAST(NULL AS DOUBLE) AS sig,
         CAST(0.0 AS DOUBLE) AS u, CAST(0.0 AS DOUBLE) AS d
  FROM s WHERE i = 0
  UNION ALL
  SELECT s.symbol, s.i, s.close,
    r.e12 + (s.close - r.e12) * (CASE WHEN s.i + 1 <= 12 THEN 1.0 / (s.i + 1) ELSE 2.0 / 13 END),
    r.e26 + (s.close - r.e26) * (CASE WHEN s.i + 1 <= 26 THEN 1.0 / (s.i + 1) ELSE 2.0 / 27 END),
    CASE
      WHEN s.i < 25 THEN NULL
      WHEN s.i = 25 THEN
        (r.e12 + (s.close - r.e12) * 2.0 / 13) - (r.e26 + (s.close - r.e26) * (1.0 / 26))
      ELSE r.sig + (((r.e12 + (s.close - r.e12) * 2.0 / 13) - (r.e26 + (s.close - r.e26) * 2.0 / 27)) - r.sig)
                   * (CASE WHEN s.i - 25 + 1 <= 9 THEN 1.0 / (s.i - 25 + 1) ELSE 2.0 / 10 END)
    END,
    r.u * (13.0 / 14) + greatest(s.close - r.close, 0),
    r.d * (13.0 / 14) + greatest(r.close - s.close, 0)
  FROM rec r JOIN s ON s.symbol = r.symbol AND s.i = r.i + 1
),
ind AS (
  SELECT s.symbol, s.ts, s.i,
    CASE WHEN s.i >= 13 THEN avg(s.close) OVER (PARTITION BY s.symbol ORDER BY s.i ROWS 13 PRECEDING) END AS sma,
    CASE WHEN s.i >= 11 THEN r.e12 END AS ema12,
    CASE WHEN s.i >= 25 THEN r.e12 - r.e26 END AS macd,
    CASE WHEN s.i >= 33 THEN r.sig END AS macd_signal,
    CASE WHEN s.i >= 33 THEN (r.e12 - r.e26) - r.sig END AS macd_hist,
    CASE WHEN s.i >= 14 AND r.u + r.d > 0 THEN 100 * r.u / (r.u + r.d) END AS rsi
  FROM s JOIN rec r ON r.symbol = s.symbol AND r.i = s.i
),
full_rows AS (
  SELECT c.symbol, c.ts, c.open, c.high, c.low, c.close, c.volume,
         ind.sma, ind.ema12, ind.macd, ind.macd_signal, ind.macd_hist, ind.rsi
  FROM clean c LEFT JOIN ind ON ind.symbol = c.symbol AND ind.ts = c.ts
),
indicator_rows AS (
  SELECT symbol, ts, open, high, low, close, volume, sma, macd, macd_signal, macd_hist, rsi
  FROM full_rows
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
    AND volume IS NOT NULL AND sma IS NOT NULL AND macd IS NOT NULL AND macd_signal IS NOT NULL
    AND macd_hist IS NOT NULL AND rsi IS NOT NULL
)"""

# First-difference AR(1) fitted on the closes of the indicator rows.
AR1_CTE = INDICATORS_CTE + """,
xs AS (
  SELECT symbol, ts, close AS x, row_number() OVER (PARTITION BY symbol ORDER BY ts) - 1 AS t
  FROM indicator_rows
),
diffs AS (
  SELECT symbol, ts, t, x,
    x - lag(x) OVER (PARTITION BY symbol ORDER BY t) AS dx,
    lag(x) OVER (PARTITION BY symbol ORDER BY t) AS prev,
    first_value(x) OVER (PARTITION BY symbol ORDER BY t) AS x0
  FROM xs
),
d2 AS (SELECT *, lag(dx) OVER (PARTITION BY symbol ORDER BY t) AS dx1 FROM diffs),
sums AS (
  SELECT symbol, count(*) AS n_obs,
    sum(CASE WHEN t >= 2 THEN dx * dx1 END) AS num, sum(CASE WHEN t >= 2 THEN dx1 * dx1 END) AS den
  FROM d2 GROUP BY symbol
),
models AS (
  SELECT symbol, n_obs,
    CASE WHEN n_obs < 3 THEN 'too_short' WHEN den = 0 THEN 'constant' ELSE 'ok' END AS status,
    CASE WHEN n_obs >= 3 AND den <> 0 THEN num / den END AS phi
  FROM sums
),
preds AS (
  SELECT d2.symbol, d2.ts, d2.t, d2.x AS actual,
    CASE WHEN d2.t < 2 THEN d2.x0 ELSE d2.prev + m.phi * d2.dx1 END AS predicted
  FROM d2 JOIN models m ON m.symbol = d2.symbol AND m.status = 'ok'
),
last_rows AS (
  SELECT symbol, arg_max(ts, t) AS last_ts, arg_max(x, t) AS last_x, arg_max(dx, t) AS last_dx FROM d2 GROUP BY symbol
),
forecasts AS (
  SELECT l.symbol, CAST(k AS INTEGER) AS step, CAST(l.last_ts + CAST(k AS INTEGER) AS DATE) AS ts,
    l.last_x + l.last_dx * (SELECT sum(pow(m.phi, j)) FROM range(1, k + 1) AS r(j)) AS forecast
  FROM last_rows l JOIN models m ON m.symbol = l.symbol AND m.status = 'ok', range(1, 8) AS h(k)
)"""


def _metrics(source: str, actual: str, predicted: str, where: str = "TRUE", keys: str = "symbol") -> str:
    return f"""
  SELECT {keys}, count(*) AS n,
    avg(abs({actual} - {predicted})) AS mae,
    sqrt(avg(({actual} - {predicted}) * ({actual} - {predicted}))) AS rmse,
    100 - avg(abs({actual} - {predicted})) / nullif(avg({actual}), 0) * 100 AS mae_accuracy,
    100 - sqrt(avg(({actual} - {predicted}) * ({actual} - {predicted}))) / nullif(avg({actual}), 0) * 100
      AS rmse_accuracy
  FROM {source} WHERE {actual} IS NOT NULL AND {predicted} IS NOT NULL AND {where}
  GROUP BY {keys}"""


ORACLES: dict[str, str] = {
    "clean_bars": f"WITH RECURSIVE {CLEAN_BARS_CTE}\nSELECT * FROM clean",
    "bar_quarantine": f"""WITH RECURSIVE {CLEAN_BARS_CTE}
SELECT DISTINCT symbol, date, open, high, low, close, volume, fetched_at, 'bad_date' AS reason
FROM typed WHERE ts IS NULL
UNION
SELECT symbol, date, open, high, low, close, volume, fetched_at, 'conflict' AS reason
FROM top_rows QUALIFY count(*) OVER (PARTITION BY symbol, ts) > 1""",
    "bars_in_period": f"""WITH RECURSIVE {CLEAN_BARS_CTE}
SELECT symbol, ts, open, high, low, close, volume FROM clean
WHERE ts > DATE '2026-06-30' - INTERVAL 1 MONTH AND ts <= DATE '2026-06-30'""",
    "series_row_numbers": f"""WITH RECURSIVE {CLEAN_BARS_CTE}
SELECT symbol, ts, CAST(row_number() OVER (PARTITION BY symbol ORDER BY ts) - 1 AS INTEGER) AS i, close FROM clean""",
    "latest_bar": f"""WITH RECURSIVE {CLEAN_BARS_CTE}
SELECT symbol, ts, open, high, low, close, volume FROM clean
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) = 1""",
    "recent_bars": f"""WITH RECURSIVE {CLEAN_BARS_CTE}
SELECT symbol, ts, close FROM clean QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) <= 100""",
    "forecast_calendar": f"""WITH RECURSIVE {CLEAN_BARS_CTE}
SELECT symbol, CAST(k AS INTEGER) AS step, CAST(max(ts) + CAST(k AS INTEGER) AS DATE) AS ts
FROM clean, range(1, 8) AS h(k) GROUP BY symbol, k""",
    "sma_table": f"""WITH RECURSIVE {INDICATORS_CTE}
SELECT c.symbol, c.ts, c.close, ind.sma FROM clean c LEFT JOIN ind ON ind.symbol = c.symbol AND ind.ts = c.ts""",
    "ema_table": f"""WITH RECURSIVE {INDICATORS_CTE}
SELECT c.symbol, c.ts, c.close, ind.ema12 AS ema FROM clean c LEFT JOIN ind ON ind.symbol = c.symbol AND ind.ts = c.ts""",
    "macd_table": f"""WITH RECURSIVE {INDICATORS_CTE}
SELECT symbol, ts, close, macd, macd_signal, macd_hist FROM full_rows""",
    "rsi_table": f"""WITH RECURSIVE {INDICATORS_CTE}
SELECT symbol, ts, close, rsi FROM full_rows""",
    "indicator_table": f"WITH RECURSIVE {INDICATORS_CTE}\nSELECT * FROM indicator_rows",
    "latest_indicators": f"""WITH RECURSIVE {INDICATORS_CTE}
SELECT symbol, ts, close, sma, macd, macd_signal, macd_hist, rsi FROM indicator_rows
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) = 1""",
    "minmax_stats": f"""WITH RECURSIVE {INDICATORS_CTE}
SELECT symbol, feature, min(v) AS min_value, max(v) AS max_value FROM (
  UNPIVOT indicator_rows ON open, high, low, close, volume, sma, macd, macd_signal, macd_hist, rsi
  INTO NAME feature VALUE v)
GROUP BY symbol, feature""",
    "naive_forecast_metrics": f"""WITH RECURSIVE {CLEAN_BARS_CTE},
prev AS (SELECT symbol, close, lag(close) OVER (PARTITION BY symbol ORDER BY ts) AS predicted FROM clean)
{_metrics("prev", "close", "predicted")}""",
    "arima_110_fit": f"""WITH RECURSIVE {AR1_CTE},
resid AS (
  SELECT d2.symbol, avg((d2.dx - m.phi * d2.dx1) * (d2.dx - m.phi * d2.dx1)) AS sigma2
  FROM d2 JOIN models m ON m.symbol = d2.symbol AND m.status = 'ok' WHERE d2.t >= 2 GROUP BY d2.symbol
)
SELECT m.symbol, 1 AS p, 1 AS d, 0 AS q, m.phi, r.sigma2, m.n_obs, m.status
FROM models m LEFT JOIN resid r ON r.symbol = m.symbol""",
    "arima_110_predict": f"""WITH RECURSIVE {AR1_CTE}
SELECT symbol, ts, actual, predicted, actual - predicted AS residual FROM preds""",
    "arima_110_forecast": f"WITH RECURSIVE {AR1_CTE}\nSELECT symbol, step, ts, forecast FROM forecasts",
    "arima_110_metrics": f"WITH RECURSIVE {AR1_CTE}\n{_metrics('preds', 'actual', 'predicted', 't >= 50')}",
    "forecast_backtest": f"""WITH RECURSIVE {AR1_CTE},
refits AS (
  SELECT symbol, t, x, dx, sum(dx * dx1) OVER w AS num, sum(dx1 * dx1) OVER w AS den
  FROM d2 WINDOW w AS (PARTITION BY symbol ORDER BY t)),
made AS (
  SELECT r.symbol, CAST(k AS INTEGER) AS step, a.x AS actual,
    r.x + r.dx * (SELECT sum(pow(r.num / r.den, j)) FROM range(1, k + 1) AS p(j)) AS predicted
  FROM refits r, range(1, 8) AS h(k), d2 a
  WHERE r.t >= 49 AND r.den > 0 AND a.symbol = r.symbol AND a.t = r.t + k)
{_metrics("made", "actual", "predicted", keys="symbol, step")}""",
    "forecast_report": f"""WITH RECURSIVE {AR1_CTE},
recent AS (SELECT * FROM preds QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) <= 100)
SELECT symbol, 'actual' AS series, ts, actual AS value FROM recent
UNION ALL SELECT symbol, 'fitted', ts, predicted FROM recent
UNION ALL SELECT symbol, 'forecast', ts, forecast FROM forecasts""",
}


# Topic messages once each, with the payload as text only when it is valid UTF-8 JSON.
_MESSAGES = """
m AS (SELECT topic, partition, "offset", any_value(value) AS value FROM {table} GROUP BY ALL),
t0 AS (SELECT *, try(decode(value)) AS raw FROM m),
t AS (SELECT *, CASE WHEN coalesce(json_valid(raw), false) AND json_type(raw) = 'OBJECT' THEN raw END AS txt FROM t0)"""

_REQUESTS = _MESSAGES.format(table="location_messages") + """,
c AS (SELECT *,
  coalesce(json_type(txt, '$.coordinates') = 'ARRAY' AND json_array_length(txt, '$.coordinates') = 2
     AND json_type(txt, '$.coordinates[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
     AND json_type(txt, '$.coordinates[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false) AS shape_ok
  FROM t),
v AS (SELECT *,
  CASE WHEN shape_ok THEN CAST(json_extract(txt, '$.coordinates[0]') AS DOUBLE) END AS la,
  CASE WHEN shape_ok THEN CAST(json_extract(txt, '$.coordinates[1]') AS DOUBLE) END AS lo FROM c),
requests AS (
  SELECT topic, partition, "offset",
    CASE WHEN coalesce(la BETWEEN -90 AND 90 AND lo BETWEEN -180 AND 180, false) THEN la END AS lat,
    CASE WHEN coalesce(la BETWEEN -90 AND 90 AND lo BETWEEN -180 AND 180, false) THEN lo END AS lon,
    CASE WHEN json_type(txt, '$.taste') = 'VARCHAR' THEN json_extract_string(txt, '$.taste') END AS taste,
    CASE WHEN coalesce(la BETWEEN -90 AND 90 AND lo BETWEEN -180 AND 180, false) THEN 'ok'
         ELSE 'no_coordinates' END AS status
  FROM v)"""

_SEARCHES = """
t AS (SELECT search_id, status_code,
        CASE WHEN coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'
              AND json_type(body, '$.features') = 'ARRAY' THEN body END AS txt
      FROM place_searches),
f AS (SELECT search_id, txt, unnest(range(CAST(json_array_length(txt, '$.features') AS BIGINT))) AS k
      FROM t WHERE txt IS NOT NULL),
g AS (SELECT search_id, k,
        json_extract(txt, '$.features[' || k || '].properties.feature_name') AS fn,
        json_extract(txt, '$.features[' || k || '].properties.poi_category') AS pc
      FROM f),
places AS (
  SELECT search_id, CAST(k AS INTEGER) AS rank,
    CASE WHEN json_type(fn) = 'VARCHAR' THEN json_extract_string(fn, '$') ELSE 'Unknown' END AS name,
    CASE json_type(pc)
      WHEN 'ARRAY' THEN CAST(json_extract_string(pc, '$[*]') AS VARCHAR[])
      WHEN 'VARCHAR' THEN [json_extract_string(pc, '$')]
      ELSE ['Unknown'] END AS category
  FROM g)"""

_CHANGES = _MESSAGES.format(table="change_messages") + """,
e AS (SELECT *, CASE WHEN json_type(txt, '$.payload') = 'OBJECT' THEN json_extract(txt, '$.payload') ELSE txt END AS env
      FROM t WHERE value IS NOT NULL),
f AS (SELECT *,
  CASE WHEN json_type(env, '$.op') = 'VARCHAR' THEN json_extract_string(env, '$.op') END AS op,
  CASE WHEN json_type(env, '$.source.lsn') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract(env, '$.source.lsn') AS BIGINT) END AS lsn,
  CASE WHEN json_type(env, '$.source.ts_ms') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract(env, '$.source.ts_ms') AS BIGINT) END AS source_ms,
  json_extract_string(env, '$.source.schema') || '.' || json_extract_string(env, '$.source.table') AS tbl
  FROM e),
changes AS (
  SELECT topic, partition, "offset", op, lsn, CAST(json_extract(env, '$.ts_ms') AS BIGINT) AS ts_ms, source_ms,
    CAST(CASE WHEN op = 'd' THEN json_extract(env, '$.before.id') ELSE json_extract(env, '$.after.id') END AS BIGINT) AS id,
    CASE WHEN op <> 'd' THEN json_extract_string(env, '$.after.email') END AS email,
    CASE WHEN op <> 'd' THEN json_extract_string(env, '$.after.display_name') END AS display_name,
    CASE WHEN op <> 'd' THEN json_extract_string(env, '$.after.tier') END AS tier,
    CASE WHEN op <> 'd' THEN CAST(json_extract(env, '$.after.balance_cents') AS BIGINT) END AS balance_cents,
    CASE WHEN op <> 'd' THEN CAST(json_extract(env, '$.after.updated_at') AS BIGINT) END AS updated_at
  FROM f WHERE txt IS NOT NULL AND op IN ('c', 'r', 'u', 'd') AND lsn IS NOT NULL AND tbl = 'public.members'),
winners AS (
  SELECT * FROM changes WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY lsn DESC, partition DESC, "offset" DESC) = 1)"""

ORACLES.update({
    "parse_location_requests": f"WITH {_REQUESTS}\nSELECT * FROM requests",
    "place_search_outcomes": f"""WITH {_SEARCHES}
SELECT search_id, status_code,
  CAST(coalesce(json_array_length(txt, '$.features'), 0) AS INTEGER) AS n_places,
  CASE WHEN coalesce(json_array_length(txt, '$.features'), 0) > 0 THEN 'ok' ELSE 'no_places' END AS status
FROM t""",
    "extract_places": f"WITH {_SEARCHES}\nSELECT * FROM places",
    "first_places": f"WITH {_SEARCHES}\nSELECT * FROM places WHERE rank < 5",
})


# Quote payloads.  DuckDB's JSON reader rejects the bare NaN token that quote
# payloads may carry, so validity is judged with NaN read as null and the
# number fields that held NaN are restored as NaN.
_QUOTE_NUMBERS = ["Open", "High", "Low", "Close", "Volume", "Dividends", "Stock Splits"]


def _quote_rows(number_type: str) -> str:
    fields = []
    for name in _QUOTE_NUMBERS:
        path = f"'$.\"{name}\"'"
        alias = name.replace(" ", "_")
        fields.append(
            f"CASE WHEN json_type(txt, {path}) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') "
            f"THEN CAST(json_extract(txt, {path}) AS {number_type}) "
            f"WHEN txt IS NOT NULL AND regexp_matches(raw, '\"{name}\"\\s*:\\s*NaN') "
            f"THEN CAST('NaN' AS {number_type}) END AS {alias}"
        )
    return f"""
m AS (SELECT topic, partition, "offset", any_value(value) AS value, any_value("timestamp") AS ts
      FROM quote_messages GROUP BY ALL),
t0 AS (SELECT *, try(decode(value)) AS raw FROM m),
t1 AS (SELECT *, regexp_replace(raw, ':\\s*NaN(\\s*[,}}])', ': null\\1', 'g') AS norm FROM t0),
t AS (SELECT *, CASE WHEN coalesce(json_valid(norm), false) AND json_type(norm) = 'OBJECT' THEN norm END AS txt FROM t1),
quotes AS (
  SELECT topic, partition, "offset", ts, value, txt,
    {", ".join(fields)},
    CASE WHEN json_type(txt, '$.symbol') = 'VARCHAR' THEN json_extract_string(txt, '$.symbol') END AS Symbol
  FROM t)"""


_QUOTE_COLUMNS = "Open, High, Low, Close, Volume, Dividends, Stock_Splits"
_QUOTE_CHANGED = " OR ".join(
    f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in ["Open", "High", "Low", "Close", "Volume", "Dividends", "Stock_Splits"])

ORACLES.update({
    "quote_stream": f"WITH {_quote_rows('FLOAT')}\nSELECT topic, partition, \"offset\", {_QUOTE_COLUMNS}, Symbol FROM quotes",
    "quote_stream_restart": f"WITH {_quote_rows('FLOAT')}\nSELECT topic, partition, \"offset\", {_QUOTE_COLUMNS}, Symbol FROM quotes",
    "quote_stream_double": f"WITH {_quote_rows('DOUBLE')}\nSELECT topic, partition, \"offset\", {_QUOTE_COLUMNS}, Symbol FROM quotes",
    "quote_parse_quarantine": f"""WITH {_quote_rows('FLOAT')}
SELECT topic, partition, "offset",
  CASE WHEN value IS NULL THEN 'null_value' WHEN txt IS NULL THEN 'bad_json' ELSE 'no_symbol' END AS reason
FROM quotes WHERE Symbol IS NULL""",
    "latest_quote_per_symbol": f"""WITH {_quote_rows('FLOAT')}
SELECT Symbol, {_QUOTE_COLUMNS}, ts AS "timestamp", partition, "offset" FROM quotes WHERE Symbol IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY Symbol ORDER BY ts DESC, partition DESC, "offset" DESC) = 1""",
    "quote_changes": f"""WITH {_quote_rows('FLOAT')},
marked AS (
  SELECT *, row_number() OVER w = 1 OR {_QUOTE_CHANGED} AS keep FROM quotes WHERE Symbol IS NOT NULL
  WINDOW w AS (PARTITION BY Symbol ORDER BY ts, partition, "offset"))
SELECT Symbol, ts AS "timestamp", partition, "offset", {_QUOTE_COLUMNS} FROM marked WHERE keep""",
})

_NEAR = "2 * 6371008.8 * asin(sqrt(least(1, pow(sin(radians({a}.lat - {b}.lat) / 2), 2) + cos(radians({a}.lat)) * cos(radians({b}.lat)) * pow(sin(radians({a}.lon - {b}.lon) / 2), 2))))"

ORACLES.update({
    "quotes_with_trend": f"""WITH RECURSIVE {INDICATORS_CTE}, {_quote_rows('FLOAT')}
SELECT q.topic, q.partition, q."offset", q.Symbol, q.Close, i.ts, i.sma, i.macd_hist, i.rsi
FROM (SELECT *, CAST(ts AS DATE) AS day FROM quotes WHERE Symbol IS NOT NULL) q
ASOF LEFT JOIN indicator_rows i ON q.Symbol = i.symbol AND q.day > i.ts""",
    "merge_venues": f"""WITH RECURSIVE
listings AS (SELECT place_id, lower(trim(name)) AS key, lat, lon FROM places
             WHERE trim(name) <> '' AND lat IS NOT NULL AND lon IS NOT NULL),
links AS (SELECT a.place_id AS a, b.place_id AS b FROM listings a JOIN listings b ON a.key = b.key AND a.place_id <> b.place_id
          WHERE {_NEAR.format(a="a", b="b")} <= 50),
reach AS (SELECT place_id AS node, place_id AS seen FROM places UNION SELECT r.node, l.b FROM reach r JOIN links l ON l.a = r.seen),
ids AS (SELECT node AS place_id, min(seen) AS venue_id FROM reach GROUP BY node)
SELECT venue_id, count(*) OVER (PARTITION BY venue_id) AS n_listings, name, lat, lon, categories FROM places JOIN ids USING (place_id)
QUALIFY row_number() OVER (PARTITION BY venue_id ORDER BY updated_at DESC, place_id) = 1""",
    "request_hotspots": f"""WITH RECURSIVE {_REQUESTS},
sent AS (SELECT DISTINCT topic, partition, "offset", date_trunc('hour', "timestamp") AS hour FROM location_messages),
valid AS (SELECT r.lat, r.lon, s.hour, CAST(floor(8 * r.lat) AS INTEGER) AS y,
            CAST(floor(8 * CASE WHEN r.lon = 180 THEN -180 ELSE r.lon END) AS INTEGER) AS x
          FROM requests r JOIN sent s USING (topic, partition, "offset") WHERE r.status = 'ok'),
cells AS (SELECT DISTINCT y, x FROM valid),
reach AS (SELECT y, x, y AS y2, x AS x2 FROM cells
          UNION SELECT r.y, r.x, c.y, c.x FROM reach r JOIN cells c ON abs(c.y - r.y2) <= 1 AND abs(c.x - r.x2) IN (0, 1, 2879)),
clusters AS (SELECT y, x, min((y2, x2)) AS c FROM reach GROUP BY y, x),
eating AS (SELECT lat, lon FROM places WHERE list_contains(categories, 'restaurant') AND lat IS NOT NULL AND lon IS NOT NULL),
points AS (SELECT DISTINCT lat, lon FROM valid),
served AS (SELECT DISTINCT p.lat, p.lon FROM points p JOIN eating e ON floor({_NEAR.format(a="p", b="e")} * 1000) / 1000 <= 1000)
SELECT c[1] / 8 AS cluster_lat, c[2] / 8 AS cluster_lon, hour, count(*) AS n_requests,
  count(*) FILTER (s.lat IS NULL) AS n_unserved, count(*) FILTER (s.lat IS NULL) / count(*) AS unserved_share
FROM valid JOIN clusters USING (y, x) LEFT JOIN served s ON s.lat = valid.lat AND s.lon = valid.lon GROUP BY c, hour""",
})

ORACLES.update({
    "signal_returns": f"""WITH ind AS ({ORACLES["indicator_table"]}),
marked AS (
  SELECT *, lag(macd_hist) OVER w AS hist0, lag(rsi) OVER w AS rsi0, row_number() OVER w AS i FROM ind
  WINDOW w AS (PARTITION BY symbol ORDER BY ts)),
given AS (
  SELECT 'any' AS signal, symbol, i, close FROM marked
  UNION ALL SELECT 'macd_up', symbol, i, close FROM marked WHERE macd_hist > 0 AND hist0 <= 0
  UNION ALL SELECT 'macd_down', symbol, i, close FROM marked WHERE macd_hist < 0 AND hist0 >= 0
  UNION ALL SELECT 'rsi_low', symbol, i, close FROM marked WHERE rsi < 30 AND rsi0 >= 30
  UNION ALL SELECT 'rsi_high', symbol, i, close FROM marked WHERE rsi > 70 AND rsi0 <= 70),
later AS (
  SELECT signal, CAST(m.i - g.i AS INTEGER) AS step, m.close / g.close - 1 AS r
  FROM given g JOIN marked m ON m.symbol = g.symbol AND m.i BETWEEN g.i + 1 AND g.i + 7 WHERE g.close <> 0)
SELECT signal, step, count(*) AS n, avg(r) AS mean_return, avg(CAST(r > 0 AS INTEGER)) AS share_up FROM later GROUP BY signal, step""",
    "comoving_symbols": f"""WITH bars AS ({ORACLES["clean_bars"]}),
moves AS (
  SELECT symbol, ts, close / nullif(lag(close) OVER (PARTITION BY symbol ORDER BY ts), 0) - 1 AS r FROM bars WHERE close IS NOT NULL),
pairs AS (
  SELECT a.symbol, b.symbol AS other_symbol, count(*) AS n_days, corr(a.r, b.r) AS correlation
  FROM moves a JOIN moves b ON a.ts = b.ts AND a.symbol <> b.symbol WHERE a.r IS NOT NULL AND b.r IS NOT NULL
  GROUP BY a.symbol, b.symbol HAVING count(*) >= 50 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r))
SELECT symbol, CAST(row_number() OVER (PARTITION BY symbol ORDER BY correlation DESC, other_symbol) AS INTEGER) AS rank,
  other_symbol, n_days, correlation FROM pairs QUALIFY rank <= 10""",
})

_NOTE_ID = "json_extract(env, CASE WHEN op = 'd' THEN '$.before.note_id' ELSE '$.after.note_id' END)"
