"""Text normalization expressions for matching spelling variants."""

from pyspark.sql import Column
from pyspark.sql.functions import java_method, lit, lower, regexp_replace, trim

_COMBINING_MARKS = r"[\x{0300}-\x{036F}]"


def normalize_text(text_col: str) -> Column:
    """Strip accents from non-null text, then lowercase and trim it.

    Unicode decomposition uses the ICU library bundled with Spark, so no rows leave the JVM.
    """
    decomposed = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("decompose"), text_col, lit(False)
    )
    return trim(lower(regexp_replace(decomposed, _COMBINING_MARKS, "")))
