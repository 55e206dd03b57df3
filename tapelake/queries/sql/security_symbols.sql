SELECT DISTINCT upper(act_symbol) AS symbol FROM securities WHERE act_symbol <> ''
