-- uses: received_trades
SELECT seq, position, symbol, trade_time, price, size FROM received_trades
