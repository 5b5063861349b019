SELECT ev, pair, p, s, t, c, i, x, r FROM trade_messages WHERE ev = 'XT' AND pair = 'X:BTC-USD'
