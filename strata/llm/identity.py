"""Row identity for jobs that split documents up and put the results together again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sorts after every real id, so that documents without one come last.
NO_ID = 2**63 - 1


def with_identity(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``_doc`` (the id, nulls last) and ``_tag`` (24 bits of the text's hash).

    Rows that repeat both id and text share an identity and so get the same
    result; rows that repeat an id with another text are told apart by the tag.
    """
    return docs.withColumns({
        "_doc": F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)),
        "_tag": F.xxhash64(text_col).bitwiseAND(0xFFFFFF),
    })
