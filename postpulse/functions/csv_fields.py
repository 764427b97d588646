"""Split individual CSV lines into fields.

``from_csv`` silently repairs malformed quoting and cannot distinguish missing fields from empty
ones, but the loaders must detect both cases.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Match a quoted field ("" escapes a quote) or an unquoted field, then a comma. \G anchors each
# match to the end of the previous one. Possessive quantifiers avoid stack overflow on long fields.
_NEXT_FIELD = r'\G("[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+),'


def split_fields(line: Column) -> Column:
    """Split a line into raw fields, quotes included, stopping at the first malformed field."""
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_NEXT_FIELD), 1)


def is_broken(line: Column, fields: Column) -> Column:
    """Check whether ``split_fields`` stopped before the end of the line."""
    return F.array_join(fields, ",") != line


def unquote(field: Column) -> Column:
    """Unquote and unescape a raw field from ``split_fields``."""
    content = F.substr(field, F.lit(2), F.length(field) - 2)
    unescaped = F.replace(content, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), unescaped).otherwise(field)
