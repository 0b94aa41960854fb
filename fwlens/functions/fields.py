"""Field extraction from raw ``key=value`` log lines.

A firewall log line is a run of white-space separated tokens such as
``date=2024-03-01 srcip=10.0.0.1 service="HTTPS"``.  Two tokenisations are
supported.  Both work on Arrow batches of lines, so each line is cut into tokens
once, however many of its fields are read:

* the default rule splits at white space *before* looking at quotes, so
  ``service="Web Proxy"`` yields ``Web`` and quoted free text can set fields
  (``msg="x dstip=1.2.3.4"`` sets ``dstip``), exactly as the original tool did;
* the quote-aware rule keeps a double-quoted value whole, so quoted free text
  can never overwrite a real field.

In both rules each token is split at its first ``=``, all leading and trailing
double quotes are stripped from the value, keys are case-sensitive and the last
repeat of a key wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# Every character that Python's ``str.split()`` treats as white space:
# \t \n \v \f \r, the separators \x1c-\x1f, space, \x85, no-break space and the
# Unicode space separators (U+1680, U+2000-U+200A, U+2028, U+2029, U+202F,
# U+205F, U+3000).  Lines are split at runs of these.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A quote-aware token: a key without white space or '=', then '=', then a
# double-quoted text without inner quotes or a run of text without white space.
# It is applied to the line as logged, so quoted white space stays as it is.
QUOTED_TOKEN = f'[^{WHITESPACE}=]*=(?:"[^"]*"|[^{WHITESPACE}]*)'

# The same token, or a run of text that belongs to none.  Taking that text too and
# never giving back a character keeps the time for a line in proportion to its length.
_QUOTED_TOKEN_OR_TEXT = re.compile(r'[^\s=]*+=(?:"[^"]*+"|\S*+)|[^\s=]++')

# Lines cut into tokens at a time, which bounds what a task holds.
_LINES_AT_ONCE = 2048

# Keys of a forward-traffic line that the named-field extraction returns.
TRAFFIC_KEYS = (
    "date", "time", "tz", "devname", "sessionid", "srcip", "srcport", "dstip",
    "dstport", "proto", "action", "service", "duration", "sentbyte", "rcvdbyte",
)

# Keys of a VPN event line used by the login reports.
VPN_KEYS = ("date", "time", "tz", "devname", "action", "tunnelid", "remip", "user", "reason")


def with_computed_once(df, columns: dict[str, Column]):
    """Adds ``columns``, each evaluated once per row even when later
    expressions read it many times.

    Catalyst inlines a projected expression into every place that reads it:
    into each key's lookup, into a filter pushed below the projection, and into
    the body of a lambda, where it is rebuilt for every array element.  For a
    parsed line that means parsing it again and again.  Producing the columns
    through a one-row ``inline`` generator stops that: what is above the
    generator reads its output, and nothing is pushed beneath it.
    """
    row = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select(*df.columns, F.inline(F.array(row)))


def spaced(line: Column | str) -> Column:
    """The line with every white-space character turned into a space and one
    space prepended, so that `` key=`` marks the start of a token.

    ``translate`` maps the line character by character, which is the costly
    part of parsing, so it only runs on lines that can hold white space other
    than a plain space: lines with a non-ASCII character (byte length differs
    from character length) or with an ASCII control white-space character.
    Other lines are used as they are.
    """
    line = F.col(line) if isinstance(line, str) else line
    needs = F.octet_length(line) != F.length(line)
    for ch in WHITESPACE:
        if ch != " " and ord(ch) < 128:
            needs = needs | line.contains(ch)
    mapped = F.when(needs, F.translate(line, WHITESPACE, " " * len(WHITESPACE))).otherwise(line)
    return F.concat(F.lit(" "), mapped)


def _tokens(lines: pa.Array, quote_aware: bool) -> tuple[np.ndarray, pa.Array]:
    """All tokens of the lines in order, and for each the number of its line."""
    if not quote_aware:
        tokens = pc.utf8_split_whitespace(lines)
        return pc.list_parent_indices(tokens).to_numpy(zero_copy_only=False), pc.list_flatten(tokens)
    found = [_QUOTED_TOKEN_OR_TEXT.findall(line or "") for line in lines.to_pylist()]
    rows = np.repeat(np.arange(len(found)), [len(tokens) for tokens in found])
    return rows, pa.array([token for tokens in found for token in tokens], pa.string())


def _pairs(lines: pa.Array, quote_aware: bool) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Line number, key and value of every token that holds ``=``, repeats included."""
    rows, tokens = _tokens(lines, quote_aware)
    parts = pc.split_pattern(tokens, "=", max_splits=1)
    has_value = pc.list_value_length(parts).to_numpy(zero_copy_only=False) == 2
    parts = parts.filter(pa.array(has_value))
    values = pc.ascii_trim(pc.list_element(parts, 1), characters='"')
    return rows[has_value], pc.list_element(parts, 0), values


def _in_slices(lines: pa.Array, parse) -> pa.Array:
    """``parse`` over a few lines at a time."""
    starts = range(0, max(len(lines), 1), _LINES_AT_ONCE)
    return pa.concat_arrays([parse(lines.slice(start, _LINES_AT_ONCE)) for start in starts])


def _named_fields(keys: list[str], quote_aware: bool):
    """A column function from lines to a struct of the last value of each key, null if it is absent."""
    def parse(lines: pa.Array) -> pa.Array:
        rows, found, values = _pairs(lines, quote_aware)
        codes = pc.fill_null(pc.index_in(found, value_set=pa.array(keys, pa.string())), -1).to_numpy(zero_copy_only=False)
        columns = []
        for code in range(len(keys)):
            at = np.flatnonzero(codes == code)
            last = np.full(len(lines), -1)
            last[rows[at]] = at  # of repeats the last one stays
            columns.append(values.take(pa.array(last, mask=last < 0)))
        return pa.StructArray.from_arrays(columns, names=keys)

    @F.arrow_udf(StructType([StructField(k, StringType()) for k in keys]))
    def named_fields(lines: pa.Array) -> pa.Array:
        return _in_slices(lines, parse)

    return named_fields


def _field_entries(quote_aware: bool):
    """A column function from lines to their distinct keys, sorted, each with its last value."""
    def parse(lines: pa.Array) -> pa.Array:
        rows, keys, values = _pairs(lines, quote_aware)
        coded = keys.dictionary_encode()
        place = np.empty(len(coded.dictionary), np.int64)
        place[pc.array_sort_indices(coded.dictionary).to_numpy()] = np.arange(len(place))
        by_key = rows * max(len(place), 1) + place[coded.indices.to_numpy(zero_copy_only=False)]
        order = np.argsort(by_key, kind="stable")
        is_last = np.diff(by_key[order], append=-1) != 0
        kept = order[is_last]
        offsets = np.searchsorted(rows[kept], np.arange(len(lines) + 1)).astype(np.int32)
        entries = pa.StructArray.from_arrays([keys.take(pa.array(kept)), values.take(pa.array(kept))], names=["key", "value"])
        return pa.ListArray.from_arrays(pa.array(offsets), entries)

    entry = StructType([StructField("key", StringType()), StructField("value", StringType())])

    @F.arrow_udf(ArrayType(entry))
    def field_entries(lines: pa.Array) -> pa.Array:
        return _in_slices(lines, parse)

    return field_entries


def with_field_entries(df, line_col: str, out_col: str, quote_aware: bool = False):
    """Adds ``out_col``: ``array<struct<key, value>>`` with one entry per
    distinct key of the line, holding the value of the key's last occurrence,
    sorted by key."""
    return with_computed_once(df, {out_col: _field_entries(quote_aware)(F.col(line_col))})


def extract_fields(df, keys: Iterable[str], line_col: str = "line", quote_aware: bool = False):
    """Adds one string column per key (null when the key is absent).

    The one-row ``inline`` generator keeps filters on the fields above the parsing,
    so that no line is parsed twice (see :func:`with_computed_once`).
    """
    fields = _named_fields(list(dict.fromkeys(keys)), quote_aware)(F.col(line_col))
    return df.select(*df.columns, F.inline(F.array(fields)))
