"""String normalization and parsing for addresses, ids and headers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from platewatch.schemas import ADDRESS_COLUMNS

# The characters with Unicode's White_Space property.
_WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def address_query() -> Column:
    """What the geocoder is asked for a row's address, like ``12+Oak+Ave+East+Hill+XQ+01234``.

    It is null unless ``address``, ``city``, ``state`` and ``zipcode`` are all set.
    """
    whitespace = F.lit(_WHITESPACE)
    separator = F.lit("+")
    address, city, state, zipcode = (
        F.btrim(name, whitespace) for name in ADDRESS_COLUMNS
    )
    query_prefix = F.replace(
        F.concat(address, separator, city, separator, state), F.lit(" "), separator
    )
    return F.concat(query_prefix, separator, zipcode)


def trimmed_inspection_id() -> Column:
    """``inspection_id`` without outer spaces, the form in which the two tables are matched."""
    return F.trim("inspection_id")


def lower_trim(column_name: str) -> Column:
    """Lowercase and trim a column, for comparisons that ignore case and surrounding spaces."""
    return F.lower(F.trim(column_name))


def declared_fields(header: Column) -> Column:
    """Extract the field names from a page header such as ``["a","b"]``, without trimming them."""
    return F.split(F.translate(header, '[]"', ""), ",")
