SELECT DISTINCT *, translate(ticker, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS symbol
FROM download_requests
