SELECT ev, pair, p, s, t, c, i, x, r FROM landed
