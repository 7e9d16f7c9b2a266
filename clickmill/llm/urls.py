"""Extract the host and path from a URL. Both are empty if the URL is null or has no ``://``."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def extract_host(url_col: str) -> Column:
    """Return the ASCII-lowercased host: the text after the first ``://``, up to a slash, query or fragment."""
    return ascii_lower(
        F.regexp_extract(F.coalesce(url_col, F.lit("")), _HOST_AND_PATH, 1)
    )


def extract_path(url_col: str) -> Column:
    """Return the path: the text after the host, up to a query or fragment."""
    return F.regexp_extract(F.coalesce(url_col, F.lit("")), _HOST_AND_PATH, 2)
