"""Reports on prices, the market, sectors, companies and news."""
