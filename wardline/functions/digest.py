"""The patient name digest.

It is an unsalted SHA-256 of the names joined by a pipe, so it can be guessed
from the names and it collides for namesakes; it is a join key, not
anonymisation. A keyed digest can't be guessed without its key.
"""

from __future__ import annotations

import hmac

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def name_digest(first: str | Column, last: str | Column, sep: str = "|") -> Column:
    """Lower-case hex SHA-256 of first and last name joined by ``sep``.

    A NULL name and its separator are skipped, so (NULL, x) and (x, NULL) share
    the digest of x and two NULLs hash the empty string. No trimming or case
    folding is applied.
    """
    first = F.col(first) if isinstance(first, str) else first
    last = F.col(last) if isinstance(last, str) else last
    return F.sha2(F.concat_ws(sep, first, last), 256)


def pseudonymize(df, cols: list[str], output: str, drop_inputs: bool = False, sep: str = "|"):
    """Adds ``output``: the SHA-256 digest of ``cols`` joined by ``sep`` (NULLs skipped).

    With ``drop_inputs`` the clear columns are removed. The digest is unsalted,
    so it links rows but does not hide the values from anyone who can guess them.
    """
    out = df.withColumn(output, F.sha2(F.concat_ws(sep, *[F.col(c) for c in cols]), 256))
    return out.drop(*cols) if drop_inputs else out


def keyed_digest(value: str | Column, key: str) -> Column:
    """Lower-case hex HMAC-SHA-256 of a text column; NULL stays NULL.

    The key travels inside the function, not as a value of the query. So it
    shows up in no plan, event log or stored table.
    """
    secret = key.encode()

    @F.pandas_udf("string")
    def keyed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: hmac.digest(secret, text.encode(), "sha256").hex(), na_action="ignore").astype(object)

    return keyed(value)
