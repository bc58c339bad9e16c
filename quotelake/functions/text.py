"""Search keys for names and symbols.

Spark has no Unicode normalisation function, so this one step runs as an
Arrow-batched pandas UDF; white space is then collapsed with Spark's own regexp.
"""

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Executors need not have this package installed: the UDF travels with its code.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _fold(text: str) -> str:
    # NFKC, then full case folding, then NFKC again because folding can undo composition.
    return unicodedata.normalize("NFKC", unicodedata.normalize("NFKC", text).casefold())


@F.pandas_udf(T.StringType())
def _fold_batch(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None else _fold(v))


def search_key(text: Column) -> Column:
    """``text`` with NFKC normalisation and full case folding, runs of white space made
    one space, and outer space removed; NULL stays NULL."""
    folded = _fold_batch(text)
    return F.trim(F.regexp_replace(folded, r"\s+", " "))


def symbol_key(text: Column) -> Column:
    """Symbol compared without case and surrounding white space (no Unicode folding)."""
    return F.lower(F.regexp_replace(text, r"^\s+|\s+$", ""))
