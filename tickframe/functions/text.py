"""String cleaning and splitting functions."""

_QUOTED_BODY_PATTERN = r'(?:[^"]++|"")*+'


def remove_nul_chars(text: str) -> str:
    """Remove NUL characters, which a crashed writer can leave in a file."""
    return f"replace({text}, chr(0), '')"


def unescape_path(path: str) -> str:
    """Decode a percent-encoded file path. Unlike form decoding, this preserves plus signs."""
    return f"url_decode(replace({path}, '+', '%2B'))"


def split_csv_fields(line: str) -> str:
    """Split a CSV record into an array of fields. An empty line yields an empty array.

    ``from_csv`` pads or truncates a record to fit its schema, which hides the original field count. Fields
    may be quoted, with embedded quotes escaped by doubling. An unclosed quote extends to the end of the line.
    """
    raw_fields = f"""regexp_extract_all(concat(',', {line}), r',((?:"{_QUOTED_BODY_PATTERN}"?)?[^,]*+)', 1)"""
    unquoted = f"""replace(regexp_replace(field, r'^"({_QUOTED_BODY_PATTERN})"?', '$1'), '""', '"')"""
    return f"""CASE
        WHEN {line} = '' THEN array()
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        ELSE transform({raw_fields}, field -> IF(startswith(field, '"'), {unquoted}, field)) END"""
