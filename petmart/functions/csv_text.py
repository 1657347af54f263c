"""CSV text as Spark expressions: records of a file body, fields of a record.

The dialect is the common one: commas separate fields; a field in double quotes
may hold commas, line breaks and doubled quotes (one quote each); a CR before a
line end belongs to the line end; the final line end does not start a record.
Empty fields, quoted or not, are NULL.  Everything here is a built-in
expression, so a file body is split on the executor that holds it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field: in quotes, with what follows the closing quote up to the comma, or plain text in
# which quotes mean nothing.  A quote that is never closed reaches to the end of the text.
_PLAIN = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf'(?:"(?:[^"]++|"")*+(?:"{_PLAIN}|\z)|(?!"){_PLAIN})'
RECORD = rf"(?!\z)({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"
# A field after its leading comma (a comma is put before the first one), so no match is empty.
FIELD = rf",({_FIELD})"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def records(body) -> Column:
    """array<string>: the records of a CSV text, header first, without line ends."""
    text = _col(body)
    return F.when(text == "", F.array(F.lit(""))).otherwise(F.regexp_extract_all(text, F.lit(RECORD), 1))


def first_record(body) -> Column:
    """The first record of a CSV text, without reading the others."""
    return F.regexp_extract(_col(body), "^" + RECORD, 1)


def raw_fields(record) -> Column:
    """array<string>: the fields of one record, still quoted as written."""
    return F.regexp_extract_all(F.concat(F.lit(","), _col(record)), F.lit(FIELD), 1)


def unquote(field) -> Column:
    """A field's value: outer quotes removed, doubled quotes halved, empty as NULL."""
    f = _col(field)
    inner = F.regexp_replace(F.regexp_extract(f, r'^"((?:[^"]++|"")*+)', 1), '""', '"')
    after = F.regexp_extract(f, r'(?s)^"(?:[^"]++|"")*+"(.*)$', 1)
    value = F.when(f.startswith('"'), F.concat(inner, after)).otherwise(f)
    return F.nullif(value, F.lit(""))


def fields(record) -> Column:
    """array<string>: the values of one record; empty fields are NULL.

    A record without quotes and line breaks is simply cut at its commas.
    """
    text = _col(record)
    plain = F.transform(F.split(text, ","), lambda f: F.nullif(f, F.lit("")))
    return F.when(text.contains('"') | text.contains("\n"), F.transform(raw_fields(text), unquote)).otherwise(plain)


def trim_blanks(c) -> Column:
    """Strip spaces and tabs around a name."""
    return F.regexp_replace(_col(c), r"^[ \t]+|[ \t]+$", "")


def header_names(record) -> Column:
    """array<string>: a header record's names, unquoted and trimmed of blanks."""
    return F.transform(raw_fields(record), lambda f: trim_blanks(F.coalesce(unquote(f), F.lit(""))))
