"""CSV dialect for extracts and exports: RFC 4180, with null as an empty field and an empty string as `""`."""

import uuid

# Preserve whitespace and line breaks in values, and treat backslashes as literal characters.
WRITER_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def reader_options() -> dict[str, str]:
    """Return the options for Spark's CSV parser."""
    # To distinguish `""` from a missing value, the parser needs a null sentinel not found in the data.
    return WRITER_OPTIONS | {"nullValue": uuid.uuid4().hex}
