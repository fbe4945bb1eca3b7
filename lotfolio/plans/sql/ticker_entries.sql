SELECT seq, asset, ticker FROM tickers
