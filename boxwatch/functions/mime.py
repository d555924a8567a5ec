"""Column expressions for building plain-text emails (RFC 5322, 2045 and 2047)."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    base64,
    concat,
    concat_ws,
    lit,
    regexp_extract_all,
    replace,
    transform,
    when,
)

_CRLF = "\r\n"
_CONTENT_HEADERS = [
    "MIME-Version: 1.0",
    'Content-Type: text/plain; charset="utf-8"',
    "Content-Transfer-Encoding: base64",
]
# Printable ASCII that fits on one line, has no leading or trailing spaces and doesn't look already encoded.
_SAFE_HEADER_VALUE = r"\A(?!.*=\?)(?! )[ -~]{1,900}(?<! )\z"
# Nine characters of up to four bytes keep an encoded header line within 76 columns.
_CHARACTERS_PER_WORD = 9
_BODY_LINE_LENGTH = 76


def build_plain_text_email(
    sender: Column, recipient: Column, subject: Column, body: Column
) -> Column:
    """Build a complete MIME message, encoding the inputs to prevent header injection."""
    return concat_ws(
        _CRLF,
        _encode_header("From", sender),
        _encode_header("To", recipient),
        _encode_header("Subject", subject),
        lit(_CRLF.join(_CONTENT_HEADERS) + _CRLF),
        _split_into_chunks(_base64(body), _BODY_LINE_LENGTH),
        lit(""),
    )


def _encode_header(name: str, value: Column) -> Column:
    encoded_words = transform(
        _split_into_chunks(value, _CHARACTERS_PER_WORD),
        lambda chunk: concat(lit("=?utf-8?b?"), _base64(chunk), lit("?=")),
    )
    header_value = when(value.rlike(_SAFE_HEADER_VALUE), value).otherwise(
        array_join(encoded_words, _CRLF + " ")
    )
    return concat(lit(f"{name}: "), header_value)


def _split_into_chunks(text: Column, length: int) -> Column:
    return regexp_extract_all(text, lit(f"(?s).{{1,{length}}}"), 0)


def _base64(text: Column) -> Column:
    """Base64-encode text without line breaks, regardless of the session's chunking setting."""
    return replace(base64(text.cast("binary")), lit(_CRLF), lit(""))
