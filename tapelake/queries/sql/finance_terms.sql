-- The terms that mark a headline as financial news, as one pattern.
SELECT 'bear|bond|bull|djia|dow|earnings|economy|fed|gdp|inflation|interest rate|investor|ipo|'
    || 'market|merger|nasdaq|recession|s&p|shares|stock|trading|wall street' AS pattern
