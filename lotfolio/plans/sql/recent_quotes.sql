-- uses: held_tickers
SELECT * FROM share_quotes SEMI JOIN held_tickers USING (ticker) WHERE quote_date BETWEEN '2024-01-24' AND '2024-01-30'
