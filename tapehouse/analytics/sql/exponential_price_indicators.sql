-- uses: prices
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER days AS step, price - lag(price) OVER days AS rise
    FROM prices WINDOW days AS (PARTITION BY symbol ORDER BY date)
), averages (symbol, date, price, step, ema_12, ema_26, macd_signal, gain, loss) AS (
    SELECT symbol, date, price, step, price, price, 0::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM numbered WHERE step = 1
    UNION ALL
    SELECT today.symbol, today.date, today.price, today.step,
           ema_12 + 2 / 13 * (today.price - ema_12) AS fast, ema_26 + 2 / 27 * (today.price - ema_26) AS slow,
           macd_signal + 2 / 10 * (fast - slow - macd_signal),
           coalesce(gain + (greatest(rise, 0) - gain) / 14, greatest(rise, 0)),
           coalesce(loss + (greatest(-rise, 0) - loss) / 14, greatest(-rise, 0))
    FROM averages JOIN numbered AS today ON today.symbol = averages.symbol AND today.step = averages.step + 1
)
SELECT symbol, date, price, ema_12, ema_26, macd_signal, 100 * gain / nullif(gain + loss, 0) AS rsi_14 FROM averages
