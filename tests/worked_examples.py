"""Portfolio and metal price test data as of 30 January 2024, small enough to verify by hand."""

PORTFOLIO = {
    "buys": """
        trade_id,account_id,asset,trade_ts,quantity,unit_price,fee
        1,1,ACME,2024-01-02,10,100,1
        2,1,ACME,2024-01-05,10,110,2
        3,1,ACME,2024-01-09,5,130,3
        4,1,BOLT,2024-01-03,4,50,1
        5,1,CRUX,2024-01-03,3,20,1
        6,1,DUNE,2024-01-10,8,25,
        7,1,ECHO,2024-01-04,6,0,0
        8,1,FERN,2024-01-04,2,40,1
        9,1,GALE,2024-01-04,1,10,0.5
        10,1,HALO,2024-01-04,2,30,1
        11,1,HALO,2024-01-06,2,,1
        12,1,IRIS,,5,10,1
        13,1,IRIS,2024-01-08,5,20,2
        14,1,JADE,2024-01-04,3,10,1
        15,1,JADE,2024-01-04,3,20,1
    """,
    "sells": """
        trade_id,account_id,asset,trade_ts,quantity
        101,1,ACME,2024-01-06,12
        102,1,ACME,2024-01-10,3
        103,1,BOLT,2024-01-08,4
        104,1,CRUX,2024-01-08,5
        105,1,DUNE,2024-01-02,3
        106,1,IRIS,2024-01-09,5
        107,1,JADE,2024-01-09,4
        108,1,ZINC,2024-01-09,1
    """,
    "tickers": """
        seq,asset,ticker
        1,ACME,OLD
        2,ACME,ACM
        3,DUNE,DUN
        4,ECHO,ECH
        5,GALE,GAL
        6,HALO,HAL
        7,IRIS,IRS
        8,JADE,JAD
        9,fern,FRN
    """,
    "share_quotes": """
        seq,ticker,quote_date,close_price
        1,ACM,2024-01-26,140
        2,ACM,2024-01-29,150
        3,ACM,2024-01-30,
        4,ACM,2024-01-31,999
        5,DUN,2024-01-30,20
        6,ECH,2024-01-30,5
        7,GAL,2024-01-30,12
        8,HAL,2024-01-24,18
        9,IRS,2024-01-23,11
        10,JAD,2024-01-30,25
    """,
    "excluded_assets": [{"asset": " GALE "}],
}

METALS = {
    "instruments": """
        metal,ticker,unit_divisor
        gold,GC=F,1
        silver,SI=F,1
        copper,HG=F,14.5833
    """,
    "metal_quotes": """
        seq,ticker,quote_date,close_price
        1,GC=F,2020-01-02,1500
        2,GC=F,2024-01-02,2000
        3,GC=F,2024-01-03,2010
        4,GC=F,2024-01-04,2020
        5,SI=F,2024-01-02,25
        6,HG=F,2024-01-03,3.645825
    """,
    "fx_rates": """
        seq,pair,quote_date,rate
        1,EURUSD=X,2020-01-02,1.2
        2,EURUSD=X,2024-01-02,1.25
        3,EURUSD=X,2024-01-03,1
        4,EURUSD=X,2024-01-05,1.1
    """,
    "metal_prices": """
        quote_date,metal,price,currency,unit,load_date
        2020-01-02,gold,1250,EUR,oz_troy,2020-01-03
        2024-01-02,gold,1590,EUR,oz_troy,2024-01-05
        2024-01-04,gold,1850,EUR,oz_troy,2024-01-05
    """,
}

REFRESHED_METAL_PRICES = """
    quote_date,metal,price,currency,unit,load_date
    2020-01-02,gold,1250,EUR,oz_troy,2020-01-03
    2024-01-02,gold,1600,EUR,oz_troy,2024-01-30
    2024-01-02,silver,20,EUR,oz_troy,2024-01-30
    2024-01-03,copper,0.25,EUR,oz_troy,2024-01-30
    2024-01-03,gold,2010,EUR,oz_troy,2024-01-30
    2024-01-04,gold,1850,EUR,oz_troy,2024-01-05
"""
