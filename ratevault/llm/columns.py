"""Column expressions and join helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count, inline, transform

from ratevault.sources.scratch import materialize_with_metrics

# ASCII whitespace, for use inside a regex character class. Words are runs of any other characters.
SPACES = r"\x20\x09-\x0D"
# This many IDs take about 64 MB in a hash table of longs.
MAX_BROADCAST_IDS = 2_000_000


def quoted(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once instead of once per element when used inside a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def add_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand an expensive ``struct`` expression into columns, replacing existing columns with the same names.

    Using a generator prevents the optimizer from duplicating the expression in downstream filters.
    """
    fields = inline(array(struct))
    other_columns = df.drop(*df.select(fields).columns).columns
    return df.select(*map(quoted, other_columns), fields)


def pack_other_columns(df: DataFrame, *excluded: str) -> Column:
    """Pack all columns except ``excluded`` into a struct to avoid name collisions with intermediate columns."""
    return F.struct(*map(quoted, df.drop(*excluded).columns))


def filter_by_ids(
    docs: DataFrame,
    ids_df: DataFrame,
    how: str,
    max_broadcast_ids: int = MAX_BROADCAST_IDS,
) -> DataFrame:
    """Filter documents with a ``left_semi`` or ``left_anti`` join against a single-column DataFrame of distinct IDs.

    The IDs are counted first and broadcast if there are at most ``max_broadcast_ids``, to avoid shuffling the texts.
    """
    ids_df, metrics = materialize_with_metrics(ids_df.toDF("doc_id"), ids=count("*"))
    joined_df = docs.join(
        broadcast(ids_df) if metrics["ids"] <= max_broadcast_ids else ids_df,
        "doc_id",
        how,
    )
    return joined_df.select(*map(quoted, docs.columns))
