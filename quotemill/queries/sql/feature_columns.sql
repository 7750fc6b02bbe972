open_price, high_price, low_price, close_price, volume, ${indicator_columns}
