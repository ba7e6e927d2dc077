"""String expressions for parsing user input and building labels and composite keys."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    struct,
    to_json,
    trim,
    when,
)

_NUMBER_PATTERN = r"\A[0-9]{1,9}\z"
_MOVIE_KEY_PATTERN = r"(?s)\A(.+)\|([0-9]{1,9})\z"


def blank_to_null(text: Column | str) -> Column:
    """Convert the empty string, which upstream sources use for missing values, to null."""
    return nullif(text, lit(""))


def parse_number(text: Column | str) -> Column:
    """Parse one to nine ASCII digits as an integer. Return null for anything else, including signs and spaces."""
    text = col(text) if isinstance(text, str) else text
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("int"))


def is_malformed_number(text: Column | str) -> Column:
    """Check whether the input is non-empty but cannot be parsed as a number."""
    return blank_to_null(text).isNotNull() & parse_number(text).isNull()


def concat_labels(*parts: Column | str) -> Column:
    """Concatenate columns and string literals into one label, treating nulls as empty strings."""
    return concat_ws("", *[lit(part).cast("string") for part in parts])


def movie_label(title_col: str = "title", year_col: str = "year") -> Column:
    """Format a movie as ``title(year)``."""
    return concat_labels(col(title_col), "(", col(year_col), ")")


def pack_movie_key(title_col: str = "title", year_col: str = "year") -> Column:
    """Build the ``title|year`` composite key that identifies movies selected for deletion."""
    return concat_labels(col(title_col), "|", col(year_col))


def unpack_movie_key(key: Column | str) -> dict[str, Column]:
    """Split a composite key into title and year, both null if it is malformed. The title may itself contain ``|``."""
    return {
        "title": blank_to_null(regexp_extract(key, _MOVIE_KEY_PATTERN, 1)),
        "year": regexp_extract(key, _MOVIE_KEY_PATTERN, 2).try_cast("int"),
    }


def as_json(columns: list[str]) -> Column:
    """Serialize columns to a JSON object, including nulls, so rows with different schemas can share a column."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})


def normalize_name(name: Column | str) -> Column:
    """Lowercase and trim a name, and collapse repeated spaces."""
    return regexp_replace(trim(lower(name)), " {2,}", " ")
