-- uses: build_dim_news
SELECT * FROM build_dim_news
