"""Document keys and helpers that prevent name collisions between input and internal columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from chainfold.functions.sql import quoted

# Rows with the same id and text are the same document. The key is never null and sorts documents
# by id, with null ids last.
DOCUMENT_KEY = (
    "struct(doc_id IS NULL AS unnamed, doc_id, xxhash64(text) AS digest) AS key"
)


def pack_documents(docs: DataFrame) -> DataFrame:
    """Select ``key`` and ``text``, nesting other columns in ``rest`` to avoid name collisions."""
    other_columns = (
        quoted(name) for name in docs.columns if name.lower() not in ("doc_id", "text")
    )
    return docs.selectExpr(
        DOCUMENT_KEY, "text", f"struct({', '.join(other_columns)}) AS rest"
    )


def unpack_documents(
    packed_df: DataFrame, columns: Sequence[str], **added_exprs: str
) -> DataFrame:
    """Restore the original ``columns`` of packed documents and append the named SQL expressions."""
    core_exprs = {"doc_id": "key.doc_id", "text": "text"}
    column_exprs = {
        name: core_exprs.get(name.lower(), f"rest.{quoted(name)}") for name in columns
    }
    return select_with_added_columns(packed_df, column_exprs, added_exprs)


def select_with_added_columns(
    df: DataFrame, column_exprs: Mapping[str, str], added_exprs: Mapping[str, str]
) -> DataFrame:
    """Select ``column_exprs`` followed by ``added_exprs``, which replace same-named columns."""
    retained_exprs = {
        name: sql
        for name, sql in column_exprs.items()
        if name.lower() not in added_exprs
    }
    return df.selectExpr(
        *(
            f"{sql} AS {quoted(name)}"
            for name, sql in {**retained_exprs, **added_exprs}.items()
        )
    )
