"""Unicode forms of text columns, which Spark has no functions for.

They run on Arrow batches. The functions that run in tasks are local ones, so that workers need
not import this library.
"""

from __future__ import annotations

from unicodedata import normalize

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def composed(text: Column) -> Column:
    """`text` with letters and their accents composed (NFC).

    Arrow's own normalisation leaves them apart, so Python composes the values beyond ASCII.
    """
    @F.arrow_udf("string")
    def compose(values: pa.Array) -> pa.Array:
        other = pc.fill_null(pc.invert(pc.string_is_ascii(values)), False)
        found = [normalize("NFC", v) for v in values.filter(other).to_pylist()]
        return pc.replace_with_mask(values, other, pa.array(found, values.type))
    return compose(text)


def plain_spelling(text: Column) -> Column:
    """`text` in lower case without accents, outer blanks and repeated blanks; NULL stays NULL.

    Accents are the combining marks that canonical decomposition sets free.
    """
    @F.arrow_udf("string")
    def strip_accents(values: pa.Array) -> pa.Array:
        return pc.replace_substring_regex(pc.utf8_normalize(values, form="NFD"), r"\p{M}+", "")
    return F.trim(F.regexp_replace(F.lower(strip_accents(text)), " +", " "))
