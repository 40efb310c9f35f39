"""Parse connection URIs for external services."""

from urllib.parse import parse_qsl


def split_options(location: str) -> tuple[str, dict[str, str]]:
    """Split ``scheme://address?name=value&...`` into the address and the percent-decoded options."""
    address, _, query = location.partition("://")[2].partition("?")
    return address, dict(parse_qsl(query, strict_parsing=True))
