"""Title comparison forms."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Functions of this module run on executors; ship them by value so executors
# need not have the package on their import path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _normal_titles(titles: pd.Series) -> pd.Series:
    return titles.str.normalize("NFC").str.strip().str.lower()


def normal_title(title: Column) -> Column:
    """A title's loose form: Unicode NFC, outer white space removed, lower case.

    Spark has no Unicode normalization function, so this runs as an
    Arrow-batched pandas UDF.  Apply it to distinct titles, not to every row.
    Lower-casing is full Unicode lower-casing.

    It is marked as not deterministic because Spark would otherwise move filters on it,
    and with them the function, below the aggregation that makes titles distinct.
    """
    return F.pandas_udf(_normal_titles, T.StringType()).asNondeterministic()(title)


def _bare_titles(titles: pd.Series) -> pd.DataFrame:
    def kept(title: str, groups: str) -> str:
        return "".join(c for c in title if unicodedata.category(c)[0] in groups)

    plain = titles.fillna("").str.normalize("NFKC").str.lower()
    return pd.DataFrame({"form": [kept(t, "LMN") for t in plain], "numerals": [kept(t, "N") for t in plain]})


def bare_title(title: Column) -> Column:
    """A title's bare ``form`` and the ``numerals`` in it, as a struct.

    The form is Unicode NFKC in lower case, without all that isn't a letter, mark or
    numeral: spacing, punctuation, trade marks.  Like ``normal_title`` it is meant for
    distinct titles.
    """
    return F.pandas_udf(_bare_titles, "form string, numerals string")(title)
