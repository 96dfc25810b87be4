"""Pandas helpers for loading the datasets and computing expected results without Spark."""

import pandas as pd

ITEM_KEY = ["itmsnm", "mrktctg"]
QUOTE_KEY = ["basdt", *ITEM_KEY]


def read(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/{name}.parquet")


def read_valid_quotes(folder: str) -> pd.DataFrame:
    return (
        read(folder, "quote_history")
        .dropna(subset=QUOTE_KEY)
        .sort_values([*ITEM_KEY, "basdt"])
    )


def read_quotes_with_returns(folder: str) -> pd.DataFrame:
    df = read_valid_quotes(folder).query("clpr > 0 and clpr > vs")
    return df.assign(r=df.vs / (df.clpr - df.vs))


def build_return_matrix(df: pd.DataFrame) -> pd.DataFrame:
    """Pivot returns into an item-by-date matrix, keeping items with at least 60 returns that are not all zero."""
    matrix = df.assign(r=df.vs / (df.clpr - df.vs)).pivot(
        index=ITEM_KEY, columns="basdt", values="r"
    )
    return matrix[(matrix.count(axis=1) >= 60) & (matrix.abs().max(axis=1) > 0)].fillna(
        0.0
    )
