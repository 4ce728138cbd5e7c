-- uses: build_dim_company
SELECT * FROM build_dim_company WHERE symbol IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date DESC NULLS LAST) = 1
