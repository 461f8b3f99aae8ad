"""Extract URLs and domain names from lines of code."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract

# A URL consists of these characters and cannot end in punctuation; its domain must be followed by a slash.
URL_PATTERN = r"https?:/[-a-zA-Z0-9+&@#/%?=~_|!:,.;]*[-a-zA-Z0-9+&@#/%=~_|]"
DOMAIN_PATTERN = r"https?://([^/]+)/"
SCHEMES = ("http://", "https://")

_DOMAIN_LABEL_PATTERN = r"(?!-)[a-z0-9-]{1,63}+(?<!-)"


def extract_first_url(line: Column) -> Column:
    """Return the first URL in a line, or an empty string if there is none."""
    return regexp_extract(line, URL_PATTERN, 0)


def extract_domain(url: Column) -> Column:
    """Return the text between ``://`` and the next slash, including any username or port, or an empty string."""
    return regexp_extract(url, DOMAIN_PATTERN, 1)


def is_valid_domain(domain: Column) -> Column:
    """Check for two or more labels of lowercase letters, digits and inner hyphens, with a TLD of 2+ characters."""
    # Possessive quantifiers avoid a regex stack overflow on hosts with thousands of labels.
    return domain.rlike(
        rf"^(?:{_DOMAIN_LABEL_PATTERN}\.)++(?=..){_DOMAIN_LABEL_PATTERN}\z"
    )


def is_cleartext(url: Column) -> Column:
    return url.startswith("http:")
