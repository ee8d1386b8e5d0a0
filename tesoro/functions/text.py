"""Text normalisation for names and codes."""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType
from pyspark import cloudpickle

# Ship this module's code with the UDF, so Python workers need not import the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SPACES = re.compile(r"\s+")


def normalize_name_value(s: str | None) -> str | None:
    """NFC, case-folded, trimmed, inner white space collapsed to one space."""
    if s is None:
        return None
    return _SPACES.sub(" ", unicodedata.normalize("NFC", s).casefold().strip())


@pandas_udf(StringType())
def normalize_name(names: pd.Series) -> pd.Series:
    """Arrow-batched name normalisation (Spark has no Unicode normal forms)."""
    return names.map(normalize_name_value, na_action="ignore")


def name_key_value(s: str | None) -> str | None:
    """The words of a name without accents, case and punctuation, in binary order with one space between them."""
    if s is None:
        return None
    kept = "".join(c for c in unicodedata.normalize("NFD", s) if unicodedata.category(c)[0] != "M").lower()
    kept = "".join(c if c.isalpha() or c.isdecimal() else " " for c in kept)
    return " ".join(sorted(kept.split()))


@pandas_udf(StringType())
def name_key(names: pd.Series) -> pd.Series:
    """Arrow-batched ``name_key_value``."""
    return names.map(name_key_value, na_action="ignore")


def canonical_form(c, domain: Sequence[str]) -> Column:
    """The domain value canonically equal (Unicode NFC/NFD alike) to the value, else the value.

    Values already in the domain take the binary fast path; only the others are
    compared with Spark's ICU ``UNICODE`` collation. Both stay in the JVM.
    """
    x = c if isinstance(c, Column) else F.col(c)
    xc = F.collate(x, "UNICODE")
    expr = F.when(x.isin(*domain), x)
    for v in domain:
        expr = expr.when(xc == F.lit(v), F.lit(v))
    return expr.otherwise(x)
