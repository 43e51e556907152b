"""Column expressions for parsing CSV exports and member files.

Spark's CSV parser silently repairs invalid quoting, does not report the field count of rejected
records and misreads some rare characters. These expressions parse the input exactly. They never
backtrack into a field, so fields of any length match in linear time and without recursion.
"""

from __future__ import annotations

import codecs
import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class CsvDialect:
    """Encoding, escaping and line terminator settings for a CSV export.

    With ``escape='"'``, quoting follows RFC 4180: quotes inside a quoted field are doubled, and
    unquoted fields cannot contain quotes or line breaks. Any other escape character escapes a
    quote or itself, and unquoted text is read literally.

    ``mixed_escapes`` accepts both doubled quotes and the escape character, which then also escapes
    itself outside quotes. Tools that write this format are not strict about quote placement, so
    any unescaped quote opens or closes quoting, even in the middle of a field.

    The charset must be UTF-8 or single-byte so that files can be split on line terminators.
    """

    charset: str = "UTF-8"
    escape: str = '"'
    line_end: str = "\n"
    mixed_escapes: bool = False

    def __post_init__(self):
        if len(self.escape) != 1:
            raise ValueError(f"escape must be one character, not {self.escape!r}")
        if self.line_end not in ("\n", "\r\n"):
            raise ValueError(f"line_end must be LF or CR LF, not {self.line_end!r}")
        if self.mixed_escapes and self.escape == '"':
            raise ValueError(
                "mixed escapes need an escape character other than the quote"
            )
        if not re.fullmatch(
            r"utf-8|ascii|iso8859-\d+|cp125\d|cp437|cp850|mac-roman", self._codec
        ):
            raise ValueError(
                f"{self.charset} is neither UTF-8 nor a known single-byte charset"
            )

    def has_width(self, record: Column, num_fields: int) -> Column:
        """Check that a record has valid quoting and exactly ``num_fields`` fields."""
        return record.rlike(
            rf"(?s)\A{self._field}(?:,{self._field}){{{num_fields - 1}}}+\z"
        )

    def field_count(self, record: Column) -> Column:
        """Return the number of fields in a record, or null if its quoting is invalid."""
        is_valid = record.rlike(rf"(?s)\A{self._field}(?:,{self._field})*+\z")
        return F.when(is_valid, F.size(self._written_fields(record)))

    def values(self, record: Column) -> Column:
        """Split a validly quoted record into fields, removing only quoting and escaping."""
        unquoted = F.transform(self._written_fields(record), self._value)
        return F.when(record.contains('"'), unquoted).otherwise(
            F.split(self._bare(record), ",")
        )

    def text(self, content: Column) -> Column:
        """Decode bytes using the dialect's charset, replacing invalid sequences with U+FFFD.

        Spark supports few charsets, so single-byte charsets are decoded as ISO-8859-1 and the
        characters that differ are then translated.
        """
        if self._codec == "utf-8":
            return F.make_valid_utf8(content.cast("string"))
        charmap = bytes(range(256)).decode(self._codec, errors="replace")
        translations = {
            chr(byte): char for byte, char in enumerate(charmap) if char != chr(byte)
        }
        decoded = F.decode(content, "ISO-8859-1")
        if not translations:
            return decoded
        return F.translate(
            decoded, "".join(translations), "".join(translations.values())
        )

    def records(self, text: Column) -> Column:
        """Split file contents into records. An unclosed quote consumes the rest of the file."""
        unquoted = r'[^"\n]+' if self.line_end == "\n" else r'[^"\r]+|\r(?!\n)'
        quoted = f'"{self._quoted_text}"?'
        if self.mixed_escapes:
            fields_pattern = f"(?:{unquoted}|{quoted})*+"
        else:
            # An opening quote must be at the start of a field. Elsewhere it is a literal.
            fields_pattern = f'(?:{quoted})?+(?:{unquoted}|(?<=,){quoted}|")*+'
        record_pattern = rf"(?s)\G(?!\z)({fields_pattern})(?:{self.line_end}|\z)"
        return F.regexp_extract_all(text, F.lit(record_pattern), 1)

    def _written_fields(self, record: Column) -> Column:
        terminated = F.concat(record, F.lit(","))
        return F.regexp_extract_all(terminated, F.lit(f"(?s)({self._field}),"), 1)

    def _value(self, field: Column) -> Column:
        escape = re.escape(self.escape)
        unquoted = _strip_quotes(field)
        escape_pattern = f'["{escape}]' if self.mixed_escapes else escape
        unescaped = F.regexp_replace(unquoted, f'{escape_pattern}(["{escape}])', "$1")
        return (
            F.when(~_is_quoted(field), self._bare(field))
            .when(unquoted.contains(self.escape) | unquoted.contains('"'), unescaped)
            .otherwise(unquoted)
        )

    def _bare(self, text: Column) -> Column:
        if not self.mixed_escapes:
            return text
        return F.replace(text, F.lit(2 * self.escape), F.lit(self.escape))

    @property
    def _codec(self) -> str:
        return codecs.lookup(self.charset).name

    @property
    def _quoted_text(self) -> str:
        if self.escape == '"':
            return '(?:[^"]+|"")*+'
        escape = re.escape(self.escape)
        doubled_quote = '|""' if self.mixed_escapes else ""
        return f'(?:[^"{escape}]+|{escape}.?{doubled_quote})*+'

    @property
    def _field(self) -> str:
        if self.escape == '"' or self.mixed_escapes:
            return rf'(?>"{self._quoted_text}"|[^",\r\n]*)'
        return f'(?>(?:"{self._quoted_text}"|(?!"))[^,]*)'


STANDARD = CsvDialect()
LEGACY = CsvDialect(charset="ISO-8859-1", escape="\\", line_end="\r\n")
WINDOWS = CsvDialect(
    charset="windows-1252", escape="\\", line_end="\r\n", mixed_escapes=True
)


def split_member_fields(line: Column) -> Column:
    """Split a line of a member file on semicolons.

    Quoted fields may contain semicolons. Enclosing quotes are stripped; other quotes are literal.
    """
    field_pattern = r'("(?:[^"]++|"")*+"|[^;]*+);'
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(";")), F.lit(field_pattern), 1
    )
    return F.transform(
        raw_fields, lambda f: F.when(_is_quoted(f), _strip_quotes(f)).otherwise(f)
    )


def _is_quoted(field: Column) -> Column:
    return field.startswith('"') & field.endswith('"') & (field != '"')


def _strip_quotes(field: Column) -> Column:
    return field.substr(F.lit(2), F.length(field) - 2)
