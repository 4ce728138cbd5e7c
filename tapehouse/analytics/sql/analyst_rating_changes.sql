-- uses: company_snapshots
SELECT symbol, date, lag(date) OVER days AS previous_date, lag(net_rating) OVER days AS previous_net_rating, net_rating,
       if(net_rating > previous_net_rating, 'upgrade', 'downgrade') AS direction
FROM (
    SELECT *, analystratingstrongbuy + analystratingbuy - analystratingsell - analystratingstrongsell AS net_rating
    FROM company_snapshots WHERE COLUMNS('analystrating') >= 0
)
WINDOW days AS (PARTITION BY symbol ORDER BY date)
QUALIFY net_rating <> previous_net_rating
