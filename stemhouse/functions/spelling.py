"""Text normalisation for matching manually entered names."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf, trim


def plain_form(text: Column) -> Column:
    """Trim and upper-case the text, then normalise it to Unicode NFC.

    Spark has no Unicode normaliser, so this uses a pandas UDF: apply it to distinct values only.
    """

    @pandas_udf("string")
    def normalise(texts: pd.Series) -> pd.Series:
        return texts.map(
            lambda s: unicodedata.normalize("NFC", s.upper()), na_action="ignore"
        )

    return normalise(trim(text))
