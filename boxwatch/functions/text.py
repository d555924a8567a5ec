"""Text formatting for alerts and digests."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    collect_list,
    lit,
    regexp_replace,
    sort_array,
    struct,
)

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_whitespace(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def pounds_text(pounds: str) -> Column:
    """Format a number to two decimal places, dropping one trailing zero: 0.65, 0.6, 12.0."""
    return regexp_replace(
        col(pounds).try_cast("decimal(38,2)").cast("string"), "0$", ""
    )


def concat_ordered(
    text: Column | str, order_by: Column | str, separator: str
) -> Column:
    """Return an aggregate that concatenates each group's strings, sorted by `order_by`."""
    text, order_by = (
        col(column) if isinstance(column, str) else column
        for column in (text, order_by)
    )
    sorted_structs = sort_array(
        collect_list(struct(order_by.alias("order"), text.alias("text")))
    )
    return array_join(sorted_structs["text"], separator)
