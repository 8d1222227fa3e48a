"""Extract the host and path from a URL. Both are empty if the URL is null or has no ``://``."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract, translate

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column | str) -> Column:
    """Extract the host, from after the first ``://`` up to a ``/``, ``?``, ``#`` or the end, with A-Z lowercased."""
    return ascii_lower(regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, from after the host up to a ``?``, ``#`` or the end."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)
