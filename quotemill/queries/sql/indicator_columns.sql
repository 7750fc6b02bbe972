ma_7, ma_14, ma_20, ma_50, rsi, macd, macd_signal, macd_histogram, bb_middle, bb_upper, bb_lower, bb_width,
atr, kc_middle, kc_upper, kc_lower, stoch_k, stoch_d
