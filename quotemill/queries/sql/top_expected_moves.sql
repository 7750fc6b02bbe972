-- uses: score_external_model
SELECT bar_date, side,
       row_number() OVER (PARTITION BY bar_date, side ORDER BY direction * round(expected_return, 9), ticker)::INTEGER
           AS move_rank,
       ticker, close_price, expected_return
FROM (
    SELECT *, predicted_next_day_price / close_price - 1 AS expected_return,
           unnest(['top', 'bottom']) AS side, unnest([-1, 1]) AS direction
    FROM score_external_model WHERE close_price > 0
) QUALIFY move_rank <= 10
