"""SQL expressions for the host and path of a ``url`` column. Both are empty if the URL is null or lacks ``://``."""

import string

_URL_PARTS_PATTERN = "'://([^/?#]*)([^?#]*)'"

HOST_EXPR = f"translate(regexp_extract(nvl(url, ''), {_URL_PARTS_PATTERN}, 1), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
PATH = f"regexp_extract(nvl(url, ''), {_URL_PARTS_PATTERN}, 2)"
