-- uses: clean_snapshots
SELECT * FROM (
    SELECT ticker, snapshot_at, bar_date, unnest([
        if(list_count([open_price, high_price, low_price, close_price, volume]) < 5, 'missing_value', NULL),
        if(open_price <= 0 OR high_price <= 0 OR low_price <= 0 OR close_price <= 0, 'non_positive_price', NULL),
        if(volume < 0, 'negative_volume', NULL),
        if(high_price < low_price, 'high_below_low', NULL),
        if(low_price <= high_price AND (open_price NOT BETWEEN low_price AND high_price
                                        OR close_price NOT BETWEEN low_price AND high_price), 'outside_range', NULL)
    ]) AS fault
    FROM clean_snapshots
) WHERE fault IS NOT NULL
