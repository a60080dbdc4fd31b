"""Text without accents."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def plain(text: str) -> str:
    """``text`` decomposed, without combining marks and in lower case."""
    if not text.isascii():
        text = "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.category(c).startswith("M"))
    return text.lower()


@F.pandas_udf(StringType())
def plain_text(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """A column of texts as ``plain`` gives them; null stays null."""
    for batch in texts:
        yield batch.map(plain, na_action="ignore")
