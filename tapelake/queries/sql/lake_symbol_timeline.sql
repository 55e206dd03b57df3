-- uses: split_adjusted_ohlcv, daily_gold_refresh, updated_silver_news, security_symbols
WITH silver_news AS MATERIALIZED (SELECT * FROM updated_silver_news),
tones AS (
    SELECT symbol, date,
           count(*) FILTER (sentiment = 'Positif') AS positives,
           count(*) FILTER (sentiment = 'Neutre') AS neutrals,
           count(*) FILTER (sentiment = 'Négatif') AS negatives,
           count(*) / max(count(*)) OVER (PARTITION BY symbol) AS share
    FROM (${symbol_mentions}) JOIN (${headline_sentiment}) USING (seq, date)
    GROUP BY symbol, date
)
SELECT symbol, date, adjusted.close AS adjusted_close, gold.close AS gold_close,
       daily_return_pct, market_direction, finance_news_ratio,
       coalesce(positives, 0) AS positive_count, coalesce(neutrals, 0) AS neutral_count,
       coalesce(negatives, 0) AS negative_count, coalesce(share, 0) AS intensity,
       paid IS TRUE AS has_dividend, due IS TRUE AS has_earnings
FROM split_adjusted_ohlcv AS adjusted
FULL JOIN daily_gold_refresh AS gold USING (symbol, date)
FULL JOIN tones USING (symbol, date)
FULL JOIN (SELECT DISTINCT act_symbol AS symbol, ex_date AS date, true AS paid FROM dividends)
     USING (symbol, date)
FULL JOIN (SELECT DISTINCT act_symbol AS symbol, date, true AS due FROM earnings_calendar)
     USING (symbol, date)
WHERE symbol IS NOT NULL AND date IS NOT NULL
